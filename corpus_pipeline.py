"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, folder)``, where the folder holds the side tables, and returns
the documents it keeps.  :func:`run` stores every stage's result and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.decontamination import is_contaminated, with_benchmark_hits
from riskloom.llm.mixing import with_mix
from riskloom.llm.neardup import near_duplicates
from riskloom.llm.scratch import Scratch
from riskloom.llm.secrets import masked, with_secrets
from riskloom.llm.toxicity import THRESHOLD, fit_toxicity, with_toxicity
from riskloom.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents whose toxicity reaches the threshold."""
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return with_toxicity(docs, model, score_column="_toxicity").where(
        F.col("_toxicity") < THRESHOLD).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each near-duplicate class, that of smallest id.

    No two rows that are left reach the similarity, however large the groups of copies.
    Rows are told apart by a stored key, so ids may repeat or be NULL; a row with an id is preferred.
    """
    scratch = Scratch(spark, "near_duplicate_rows")
    rows = scratch.keep("rows", docs.withColumn("_row", F.monotonically_increasing_id()))
    classes = near_duplicates(rows, id_column="_row").select(F.col("id").alias("_row"), "class_id")
    kept = rows.select("_row", "doc_id").join(classes, "_row").groupBy("class_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents of which a twentieth or more repeats benchmark items."""
    return with_benchmark_hits(docs, read_table(spark, folder, "benchmark"), "_hits").where(
        ~is_contaminated("_hits")).drop("_hits")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret in the texts by a mask, and count their characters anew."""
    found = with_secrets(docs, spans_column="_secrets")
    text = masked("text", "_secrets")
    return found.withColumns({
        "text": text, "n_chars": F.when(F.size("_secrets") > 0, F.length(text)).otherwise(
            F.col("n_chars")).cast(docs.schema["n_chars"].dataType)}).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep what the weighted mix takes; ``copies`` says how often to repeat a document."""
    return with_mix(docs).where("mix.copies > 0").select(*docs.columns, "mix.copies")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    scratch = Scratch(spark, "corpus_pipeline")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(f"stage-{number}", stage(spark, docs, folder))
    return docs
