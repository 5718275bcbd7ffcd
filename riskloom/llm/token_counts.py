"""Token counts kept in a digest cache.

A count depends on two things only: the text and the tokenizer file.  The cache stores
counts by the digests of both.  A run joins the texts' digests to it, encodes one text for
each digest that is missing, appends those counts, and reads all counts back.  A new
tokenizer version has another digest, so its counts never mix with old ones.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .scratch import Scratch
from .words import batches

CACHE_SCHEMA = "content string, n_tokens bigint, tokenizer string"


@lru_cache(maxsize=1)
def _tokenizer(name: str, data: bytes):
    """Encoder of a ``.json`` (tokenizers) or ``.model`` (sentencepiece) file."""
    if name.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=data)
        return lambda texts: [len(t) for t in model.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    model = Tokenizer.from_buffer(data)
    model.no_truncation()
    model.no_padding()
    return lambda texts: [len(t) for t in model.encode_batch_fast(texts, add_special_tokens=False)]


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Bytes and tokens of every whole text, as ``(id, n_bytes, n_tokens)``.

    ``tokenizer_path`` is a file the driver can read.  ``cache_path`` is a parquet folder in
    shared storage, made by the first run.  NULL texts count as empty.  No special tokens
    are added and nothing is cut or padded.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, "rb") as file:
        data = file.read()
    version = hashlib.sha256(data).hexdigest()
    shared = spark.sparkContext.broadcast((os.path.basename(tokenizer_path), data))
    scratch = Scratch(spark, "token_counts")

    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    digests = scratch.keep("digests", texts.select(
        "id", F.sha2("text", 256).alias("content"),
        F.octet_length("text").cast("bigint").alias("n_bytes")))
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").partitionBy(
        "tokenizer").parquet(cache_path)
    cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)
    missing = scratch.keep("missing", digests.groupBy("content").agg(F.min("id").alias("id")).join(
        cache, "content", "left_anti"))

    def encode(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = _tokenizer(*shared.value)
        for part in rows:
            whole = part["text"].tolist()
            for some in batches(whole):
                yield pd.DataFrame({"content": part["content"].iloc[some],
                                    "n_tokens": counts(whole[some])})

    # The id stands for one copy, so that a text held by many documents is encoded once
    # and the join has no hot key.
    wanted = missing.select(F.col("id").alias("first"), F.col("content").alias("digest"))
    new = texts.withColumn("content", F.sha2("text", 256)).join(
        wanted, F.col("id").eqNullSafe(F.col("first")) & (F.col("content") == F.col("digest")),
        "left_semi").select("content", "text")
    new.mapInPandas(encode, "content string, n_tokens bigint").withColumn(
        "tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(cache_path)
    cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)
    counts = scratch.keep("counts", cache.groupBy("content").agg(F.min("n_tokens").alias("n_tokens")))
    return digests.join(counts, "content").select("id", "n_bytes", "n_tokens")
