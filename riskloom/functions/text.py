"""Text expressions for model responses: cleaning, balanced-brace extraction and
strict JSON-object checks, all as JVM regular expressions and higher-order functions.

Regular expressions use ``(?U)`` so ``\\s`` is Unicode white space, and ``(?d)``
(Unix lines) so that only ``\\n`` ends a line, as in Python's ``re``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the ASCII separators Python's str.strip() also removes.
_WS = r"[\s\x1c-\x1f]"
_STRIP = rf"(?U)^{_WS}+|{_WS}+$"
_OPEN_FENCE = r"(?U)^```(?i:json)?\s*"
_CLOSE_FENCE = r"(?U)\s*```$"
_JSON_TAG = r"(?U)^(?i:json)\s*"
_HEADING_LINE = r"(?Udm)^#+\s*(?i:JSON Response):?.*$"
_FALLBACK_HEADING = r"(?Udm)^#+\s*"
_FALLBACK_MARKS = r'[`*"]'
_FALLBACK_TAIL = r"(?Uis)JSON Response:.*"
# JSON white space only (space, tab, line feed, carriage return).
_JSON_WS = r"^[ \t\n\r]+|[ \t\n\r]+$"
# A JSON string literal; replaced by "" so that braces inside strings do not count.
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Text up to and including the next brace.
_BRACE_TOKEN = r"[^{}]*[{}]"

NO_NARRATIVE = "No narrative generated."


def py_strip(c: Column) -> Column:
    return F.regexp_replace(c, _STRIP, "")


def normalize_response(text: Column) -> Column:
    """Strip fences, a leading json tag and 'JSON Response' heading lines; '' for NULL."""
    t = py_strip(F.coalesce(text, F.lit("")))
    t = F.regexp_replace(t, _OPEN_FENCE, "")
    t = F.regexp_replace(t, _CLOSE_FENCE, "")
    t = F.regexp_replace(t, _JSON_TAG, "")
    t = F.regexp_replace(t, _HEADING_LINE, "")
    return py_strip(t)


def balanced_braces(text: Column) -> Column:
    """From the first '{' of the stripped text through the '}' where the brace count
    returns to zero; NULL when there is no '{' or the count never returns to zero.
    Every brace counts, also inside JSON strings."""
    t = py_strip(text)
    start = F.instr(t, "{")
    tail = F.when(start > 0, F.substring(t, start, 1 << 30))
    tokens = F.regexp_extract_all(tail, F.lit(_BRACE_TOKEN), 0)
    init = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("length"), F.lit(-1).alias("end"))

    def step(acc, tok):
        delta = F.when(F.substring(tok, -1, 1) == "{", F.lit(1)).otherwise(F.lit(-1))
        depth = acc["depth"] + delta
        length = acc["length"] + F.length(tok)
        done = F.struct(acc["depth"].alias("depth"), acc["length"].alias("length"),
                        acc["end"].alias("end"))
        moved = F.struct(depth.alias("depth"), length.alias("length"),
                         F.when(depth == 0, length).otherwise(F.lit(-1)).alias("end"))
        return F.when(acc["end"] >= 0, done).otherwise(moved)

    end = F.aggregate(tokens, init, step)["end"]
    return F.when(end > 0, F.substring(tail, 1, end))


def is_json_object(text: Column) -> Column:
    """True when ``text`` (JSON white space around it allowed) is exactly one valid
    standard JSON object, without trailing text."""
    t = F.regexp_replace(text, _JSON_WS, "")
    skeleton = F.regexp_replace(t, _JSON_STRING, '""')
    whole = balanced_braces(skeleton) == skeleton
    return F.coalesce(t.startswith("{") & whole & F.try_parse_json(t).isNotNull(), F.lit(False))


def json_field_text(variant: Column, field: str) -> Column:
    """A top-level field as text: strings as their value, JSON null as NULL, other
    values as their JSON text; NULL when absent (see ``has_field``)."""
    v = F.try_variant_get(variant, f"$.{field}", "variant")
    kind = F.schema_of_variant(v)
    return (F.when(kind == "STRING", F.try_variant_get(variant, f"$.{field}", "string"))
             .when(kind == "VOID", F.lit(None).cast("string"))
             .otherwise(F.to_json(v)))


def json_string_field(variant: Column, field: str) -> Column:
    """A top-level field when it is a JSON string, else NULL."""
    v = F.try_variant_get(variant, f"$.{field}", "variant")
    return F.when(F.schema_of_variant(v) == "STRING",
                  F.try_variant_get(variant, f"$.{field}", "string"))


def has_field(variant: Column, field: str) -> Column:
    """Whether the object has the key (also when its value is JSON null)."""
    return F.try_variant_get(variant, f"$.{field}", "variant").isNotNull()


def json_text_list(variant: Column, field: str) -> Column:
    """A top-level array field as a list of texts (strings as values, others as JSON);
    NULL when the field is absent or not an array."""
    v = F.try_variant_get(variant, f"$.{field}", "variant")
    arr = F.try_variant_get(variant, f"$.{field}", "array<variant>")
    texts = F.transform(arr, lambda x: F.when(F.schema_of_variant(x) == "STRING",
                                              F.variant_get(x, "$", "string"))
                                        .otherwise(F.to_json(x)))
    return F.when(F.schema_of_variant(v).startswith("ARRAY"), texts)


def json_string_list(variant: Column, field: str) -> Column:
    """The strings in a top-level array field; NULL when the field is absent or not an array."""
    v = F.try_variant_get(variant, f"$.{field}", "variant")
    arr = F.try_variant_get(variant, f"$.{field}", "array<variant>")
    texts = F.transform(arr, lambda x: F.when(F.schema_of_variant(x) == "STRING", F.variant_get(x, "$", "string")))
    return F.when(F.schema_of_variant(v).startswith("ARRAY"), F.array_compact(texts))


def fallback_summary(cleaned: Column, empty_text: str = NO_NARRATIVE) -> Column:
    """Plain text from an unparsed response: heading marks, backticks, '*' and '"'
    removed, anything from 'JSON Response:' on dropped, trimmed."""
    t = F.regexp_replace(cleaned, _FALLBACK_HEADING, "")
    t = F.regexp_replace(t, _FALLBACK_MARKS, "")
    t = py_strip(F.regexp_replace(t, _FALLBACK_TAIL, ""))
    return F.when(t == "", F.lit(empty_text)).otherwise(t)
