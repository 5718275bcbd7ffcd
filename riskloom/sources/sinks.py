"""Sinks: JSON documents that keep NULL fields, plain-text files per group, parquet tables.

Every writer takes its output folder as an argument and returns the written data
read back, so a job's result is what actually landed in storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DataType, DoubleType, FloatType, MapType, StructField,
                               StructType)


# Times keep their microseconds in JSON.
_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
          "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _sanitize(col, dtype: DataType):
    """Replace NaN and infinities by NULL at any nesting depth."""
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.when(~F.isnan(col) & (F.abs(col) != F.lit(float("inf"))), col)
    if isinstance(dtype, StructType):
        fields = [_sanitize(col[f.name], f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(col.isNotNull(), F.struct(*fields))
    if isinstance(dtype, ArrayType):
        return F.transform(col, lambda x: _sanitize(x, dtype.elementType))
    if isinstance(dtype, MapType):
        return F.transform_values(col, lambda _, v: _sanitize(v, dtype.valueType))
    return col


def sanitize_non_finite(df: DataFrame) -> DataFrame:
    """NaN and infinities become NULL in every floating column, nested ones included."""
    return df.select(*[_sanitize(F.col(f"`{f.name}`"), f.dataType).alias(f.name)
                       for f in df.schema.fields])


def write_json_records(df: DataFrame, path: str, *, partition_by: str | None = None) -> DataFrame:
    """Write one JSON object per row with every field present (NULL as null) and no
    non-finite numbers; return the documents read back with the same schema."""
    clean = sanitize_non_finite(df)
    writer = clean.write.mode("overwrite").option("ignoreNullFields", "false").options(**_TIMES)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.json(path)
    spark: SparkSession = df.sparkSession
    reader = spark.read.schema(_nullable(clean.schema)).options(**_TIMES)
    return reader.json(path).select(*df.columns)


def _nullable(schema: StructType) -> StructType:
    return StructType([StructField(f.name, f.dataType, True) for f in schema.fields])


def write_table(df: DataFrame, path: str, *, partition_by: str | None = None,
                mode: str = "overwrite") -> DataFrame:
    """Write parquet and return the table read back, with the types it was written with."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
