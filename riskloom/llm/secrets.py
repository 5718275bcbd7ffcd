"""Secrets in texts: known formats, and strings that pass for random.

Known formats are found by pattern.  Any other long token is put through three tests, each
asking whether ordinary text could look like this: a chi-squared test of how evenly it uses
the alphabet of its encoding, a runs test of how often it switches between digits, capitals
and small letters, and a serial correlation test that ordered sequences fail.  The evidence
of the first two is added up (Stouffer), so short keys stand out too; the third is a veto.

Long tokens give the tests more to go by than short ones.  The false discovery rate is
therefore held (Benjamini-Hochberg) within bands of length, over the tokens of all
documents.  Only the cut of each band travels, as one number.

Everything is a column expression: texts never leave the JVM and are never shuffled.
Positions count characters (code points) from 0; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kind, pattern, and the group and least length that a match must have.
KNOWN = (
    ("assign", r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
               r"([A-Za-z0-9+/_.=-]+)", 1, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
BANDS = (20, 28, 40, 64)
FALSE_DISCOVERIES = 0.05
# Items of an array that are gathered at a time.
BLOCK = 256

_DIGITS, _SMALL = "0123456789", "abcdefghijklmnopqrstuvwxyz"
# Encoding, pattern, alphabet, and how often two and three letters of ordinary text agree.
_ENCODINGS = (
    ("hex", "^([0-9a-f]+|[0-9A-F]+)$", _DIGITS + "abcdef", 0.17, 0.03),
    ("base32", "^[A-Z2-7]+$", _SMALL + "234567", 0.066, 0.0054),
    ("base64", "", _SMALL.upper() + _SMALL + _DIGITS + "+/", 0.066, 0.0054),
)


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _running(items: str, value: str, start: str, merge: str) -> str:
    """SQL for what all earlier items of an array come to, for each item.

    ``value`` gives the number of item ``x``, and ``merge`` joins numbers ``a`` and ``v``.  Appending
    to an array copies it, so results are gathered in blocks, which keeps long arrays in proportion.
    """
    merged = f"transform(array({value}), v -> {merge})[0]"

    def gather(things: str, first: str, step: str) -> str:
        return (f"aggregate({things}, struct({first} AS a, CAST(array() AS array<int>) AS out), (s, x) -> struct("
                f"transform(array(s.a), a -> {step})[0] AS a, array_append(s.out, s.a) AS out), s -> s.out)")

    block = f"slice(items, b * {BLOCK} + 1, {BLOCK})"
    totals = f"transform(blocks, b -> aggregate({block}, {start}, (a, x) -> {merged}))"
    before = gather(totals, start, f"transform(array(x), v -> {merge})[0]")
    return f"""transform(array({items}), items -> transform(array(sequence(0, size(items) DIV {BLOCK})),
        blocks -> flatten(zip_with(blocks, {before}, (b, first) -> {gather(block, 'first', merged)})))[0])[0]"""


def _places(text: str, kind: str, pattern: str) -> str:
    """SQL for all matches of a pattern, as structs of start, end, kind and the match."""
    pattern = _quoted(pattern)
    pieces = (f"zip_with(split({text}, {pattern}, -1), regexp_extract_all({text}, {pattern}, 0), "
              "(gap, hit) -> struct(length(gap) AS gap, hit AS hit))")
    at = _running("pieces", "x.gap + coalesce(length(x.hit), 0)", "0", "a + v")
    return f"""CASE WHEN {text} RLIKE {pattern} THEN transform(array({pieces}), pieces -> filter(zip_with(pieces, {at},
        (x, at) -> struct(at + x.gap AS start, at + x.gap + length(x.hit) AS end, '{kind}' AS kind, x.hit AS hit)),
        x -> x.hit IS NOT NULL))[0] ELSE CAST(array() AS array<struct<start:int,end:int,kind:string,hit:string>>) END"""


def known_secrets(text: str = "text") -> Column:
    """Secrets of known formats by start, then in the order of ``KNOWN``."""
    parts = []
    for kind, pattern, group, least in KNOWN:
        found = _places(f"coalesce({text}, '')", kind, pattern)
        parts.append(f"filter({found}, x -> length(regexp_extract(x.hit, {_quoted(pattern)}, "
                     f"{group})) >= {least})")
    return F.expr(_by_place(f"concat({', '.join(parts)})"))


def _by_place(spans: str) -> str:
    kinds = ", ".join(f"'{k}'" for k in [k[0] for k in KNOWN] + ["random"])
    return f"""array_sort({spans}, (x, y) -> CASE
        WHEN x.start <> y.start THEN x.start - y.start
        ELSE int(array_position(array({kinds}), x.kind) - array_position(array({kinds}), y.kind)) END)"""


def _chi_squared(token: str) -> str:
    """How many deviations the letter counts are more even than those of ordinary text."""
    cases, token = [], f"translate({token}, '-_', '+/')"
    for _, pattern, alphabet, two, three in _ENCODINGS:
        k = len(alphabet)
        letters = f"split('{alphabet}', '')"
        text = token if k == 64 else f"lower({token})"
        squares = (f"aggregate({letters}, 0D, (a, c) -> a + pow(length({token}) - "
                   f"length(replace({text}, c, '')), 2))")
        n = f"double(length({token}))"
        spread = (f"{k} * ({n} - 1) * sqrt({2 * two * (1 - two)} / ({n} * ({n} - 1)) "
                  f"+ {4 * (three - two * two)} / {n})")
        value = f"({k} * (1 + ({n} - 1) * {two}) - {k} * {squares} / {n}) / ({spread})"
        cases.append(f"WHEN {token} RLIKE '{pattern}' THEN {value}" if pattern else f"ELSE {value}")
    return f"CASE {' '.join(cases)} END"


def _runs(token: str) -> str:
    """How many deviations more often the kind of letter changes than in ordinary text."""
    letters = kinds = f"regexp_replace({token}, '[^0-9A-Za-z]', '')"
    for group, mark in (("[0-9]", "0"), ("[A-Z]", "A"), ("[a-z]", "a")):
        kinds = f"regexp_replace({kinds}, '{group}', '{mark}')"
    runs = f"length(regexp_replace({kinds}, '(.)\\\\1+', '$1'))"
    pairs = f"greatest(1, length({letters}) - 1)"
    return f"({runs} - 1.5 - 0.1 * {pairs}) / sqrt(0.2 * {pairs})"


def _serial(token: str) -> str:
    """How many deviations the correlation of neighbours stays below that of a sequence."""
    sums = f"""aggregate(split({token}, ''), struct(0D AS n, 0D AS sum, 0D AS squares, 0D AS pairs, 0D AS first, 0D AS last),
        (s, c) -> transform(array(CAST(ascii(c) AS double)), v -> struct(s.n + 1 AS n, s.sum + v AS sum,
            s.squares + v * v AS squares, s.pairs + s.last * v AS pairs, IF(s.n = 0, v, s.first) AS first, v AS last))[0])"""
    spread = "greatest(1e-9, s.squares - s.sum * s.sum / s.n)"
    together = "(s.pairs - s.sum / s.n * (2 * s.sum - s.first - s.last) + (s.n - 1) * pow(s.sum / s.n, 2))"
    return (f"transform(array({sums}), s -> (0.8673 - atanh(least(0.999, abs({together} / {spread})))) "
            "* sqrt(s.n - 3))[0]")


def random_tokens(text: str, known: str) -> Column:
    """Long tokens outside known secrets, with their ``z`` (evidence of randomness) and
    length ``band``."""
    tokens = _places(f"coalesce({text}, '')", "random", TOKEN)
    # In order of place, a token is free if no earlier secret reaches it and no later one starts in it.
    spans = (f"array_sort(concat(transform({known}, k -> struct(k.start, k.end, 'known' AS kind, k.hit)), "
             f"transform({tokens}, t -> struct(t.start, t.end, t.kind, t.hit))))")
    reach = _running("spans", "IF(x.kind = 'known', x.end, 0)", "0", "greatest(a, v)")
    ahead = _running("reverse(spans)", "IF(x.kind = 'known', x.start, 2147483647)", "2147483647", "least(a, v)")
    free = f"""CASE WHEN {text} RLIKE {_quoted(TOKEN)} THEN transform(filter(transform(array({spans}), spans -> zip_with(
        zip_with(spans, {reach}, (t, reach) -> struct(t, reach)), reverse({ahead}),
        (x, ahead) -> struct(x.t AS t, x.reach <= x.t.start AND ahead >= x.t.end AS free)))[0],
        x -> x.free AND x.t.kind = 'random'), x -> x.t)
        ELSE CAST(array() AS array<struct<start:int,end:int,kind:string,hit:string>>) END"""
    band = " + ".join(f"int(length(t.hit) >= {b})" for b in BANDS[1:])
    # Paths and identifiers use their letters about one deviation more evenly than prose.
    both = f"({_chi_squared('t.hit')} - 1 + {_runs('t.hit')}) / sqrt(2)"
    z = f"CASE WHEN {_serial('t.hit')} > 0 THEN {both} ELSE 0D END"
    return F.expr(f"transform({free}, t -> struct(t.start, t.end, t.kind, t.hit, "
                  f"round({z}, 2) AS z, {band} AS band))")


def _cuts(tokens: DataFrame, share: float) -> dict[int, float]:
    """For each length band the least ``z`` that keeps the false discovery rate."""
    counts = tokens.groupBy("band", F.least("z", F.lit(12.0)).alias("z")).count()
    ranked = counts.selectExpr("band", "z", "sum(count) OVER (PARTITION BY band) AS all",
                               "sum(count) OVER (PARTITION BY band ORDER BY z DESC) AS better")
    passing = ranked.where(f"z > 0 AND exp(-0.717 * z - 0.416 * z * z) / 2 * all <= {share} * better")
    return {r["band"]: r["z"] for r in passing.groupBy("band").agg(F.min("z").alias("z")).collect()}


def with_secrets(docs: DataFrame, text_column: str = "text", spans_column: str = "secrets",
                 share: float = FALSE_DISCOVERIES) -> DataFrame:
    """Add all secrets of each text as an array of ``(start, end, kind, hit)`` by place.

    NULL and empty texts have none.  The documents are read twice: once to set the cuts of
    the length bands, once to apply them.
    """
    text = f"`{text_column}`"
    known = docs.select(F.col(text_column).alias("text")).withColumn("known", known_secrets())
    tokens = known.select(F.explode(random_tokens("text", "known")).alias("t")).select("t.*")
    cuts = _cuts(tokens, share)
    enough = " OR ".join(f"(t.band = {band} AND t.z >= {z})" for band, z in cuts.items()) or "false"
    found = docs.withColumn(spans_column, known_secrets(text))
    if cuts:
        found = found.withColumn("__random", random_tokens(text, spans_column)).withColumn(
            spans_column, F.expr(_by_place(
                f"concat({spans_column}, transform(filter(__random, t -> {enough}), "
                "t -> struct(t.start, t.end, t.kind, t.hit)))"))).drop("__random")
    return found


def joined_places(spans: str, where: str = "true") -> Column:
    """The spans as ``kind:start:end``, separated by commas."""
    return F.expr(f"array_join(transform(filter({spans}, x -> {where}), "
                  "x -> concat_ws(':', x.kind, x.start, x.end)), ',')")


def masked(text: str, spans: str, mask: str = "[SECRET]") -> Column:
    """The text with every secret replaced by a mask; secrets that overlap have one in common."""
    reach = _running(spans, "x.end", "0", "greatest(a, v)")
    return F.expr(f"""CASE WHEN size({spans}) > 0 THEN transform(array(split({text}, '')), letters -> concat(
        array_join(zip_with({spans}, {reach}, (x, at) -> CASE WHEN x.start < at THEN ''
            ELSE concat(array_join(slice(letters, at + 1, x.start - at), ''), '{mask}') END), ''),
        array_join(slice(letters, array_max(transform({spans}, x -> x.end)) + 1, size(letters)), '')))[0]
        ELSE {text} END""")
