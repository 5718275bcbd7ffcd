"""The training-data operators applied to the tables of a folder.

Each function takes a session and a folder that holds ``documents``, ``labels``,
``benchmark``, ``embeddings`` and ``pages`` as ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_path
from ..sources.tables import read_table
from .copies import exact_copies
from .decontamination import is_contaminated, with_benchmark_hits
from .labelled import held_out
from .licences import with_licences
from .manifest import audit, field_digest
from .mixing import with_mix
from .neardup import near_duplicates
from .quality import fit_quality, with_quality
from .secrets import joined_places, with_secrets
from .token_counts import count_tokens
from .topk import top_k
from .toxicity import THRESHOLD, fit_toxicity, with_toxicity
from .warc import read_records, write_archive
from .whitening import whiten

TOKEN_LIMIT = 512


def toxicity(spark: SparkSession, base: str) -> DataFrame:
    """A toxicity score for every document, to judge and filter a crawl."""
    docs = read_table(spark, base, "documents")
    model = fit_toxicity(docs, read_table(spark, base, "labels"))
    return with_toxicity(docs.select("doc_id", "text"), model, score_column="score").select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def secrets(spark: SparkSession, base: str) -> DataFrame:
    """Where each document holds passwords, access keys and other secrets."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    known = "x.kind <> 'random'"
    counts = [F.expr(f"CAST(size(filter(secrets, x -> x.kind = '{kind}')) AS bigint) AS n_{kind}")
              for kind in ("assign", "access", "hex", "random")]
    return with_secrets(docs).select(
        "doc_id", *counts[:3], F.sha2(joined_places("secrets", known), 256).alias("base_sha256"),
        joined_places("secrets").alias("spans"), counts[3])


def near_duplicate_classes(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate class of every document, to keep one of each."""
    return near_duplicates(read_table(spark, base, "documents")).select(
        F.col("id").alias("doc_id"), "class_id", (F.col("id") == F.col("class_id")).alias("kept"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, in whole numbers."""
    vectors = read_table(spark, base, "embeddings").where(
        "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))").selectExpr(
        "vec_id", "transform(embedding, x -> floor(256 * double(x))) AS vector")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return with_benchmark_hits(docs, read_table(spark, base, "benchmark")).select(
        "doc_id", "hits.n_words", "hits.n_hit",
        F.size("hits.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        is_contaminated("hits").alias("contaminated"))


def token_counts(spark: SparkSession, base: str, tokenizer_path: str | None = None,
                 cache_path: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR``
    names.  Without a cache path the run starts with an empty cache.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(read_table(spark, base, "documents"), path,
                          cache_path or fresh_path(spark, "token_cache"))
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens",
                         (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def quality(spark: SparkSession, base: str) -> DataFrame:
    """A quality score for every document."""
    docs = read_table(spark, base, "documents")
    model = fit_quality(docs, read_table(spark, base, "labels"))
    return with_quality(docs.select("doc_id", "text"), model, score_column="score").select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def licences(spark: SparkSession, base: str) -> DataFrame:
    """The licence notices in each document, and the most similar one."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    best = "array_max(transform(licences, x -> struct(x.dice AS dice, -x.start AS place, x.licence AS licence)))"
    return with_licences(docs).select("doc_id", "licences", F.expr(f"{best}.licence").alias("licence"),
                                      F.expr(f"{best}.dice").alias("dice"))


def archived_pages(spark: SparkSession, base: str, archive_path: str | None = None) -> DataFrame:
    """Archive every page with its payload stored once, and report what the archive holds."""
    path = archive_path or fresh_path(spark, "archive")
    write_archive(read_table(spark, base, "pages"), path)
    return read_records(spark, path).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "source")
    return with_mix(docs).select("doc_id", "mix.size", "mix.source_size", "mix.target",
                                 F.expr("mix.size * mix.copies").alias("taken"))


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """For every document the one that stays of all with the same text, to drop exact copies."""
    return exact_copies(read_table(spark, base, "documents")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
        F.lower(F.hex("digest")).alias("text_sha256"))


def whitened_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 32 strongest whitened components of every embedding, in steps of 1/64."""
    vectors = read_table(spark, base, "embeddings").where(
        "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))").selectExpr(
        "vec_id", "transform(embedding, x -> floor(64 * double(x)) + 1000000) AS vector")
    return whiten(vectors).select(
        F.col("id").alias("vec_id"), "component", "n", "deviation", "whitened", "explained", "identity_error")


def manifest_audit(spark: SparkSession, base: str) -> DataFrame:
    """Prove every document against the root of a Merkle manifest, one tree for each language.

    To show that changes are found, about a seventh of the documents is checked with a character
    count that is one too high.
    """
    docs = read_table(spark, base, "documents")
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0,
                     F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    rows = docs.select(F.col("doc_id").alias("id"), F.col("lang").alias("tree"),
                       field_digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
                       field_digest("doc_id", "source", "lang", altered, "text").alias("found"))
    return audit(rows).withColumnRenamed("id", "doc_id")
