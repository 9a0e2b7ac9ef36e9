"""Shared pieces of the corpus operators: reading the tables, writing
intermediate tables to the cluster's shared folder, and row numbers that
never put a whole group in one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgeplane.session import run_dir, table_path

#: A word: a run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Rows that one window task numbers, on average.
ROWS_PER_BUCKET = 10_000


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Writes ``df`` to a fresh folder under the shared work folder and reads
    it back: later steps do not recompute it, and a lost executor costs no
    more than the tasks it ran."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def group_key(col: Column) -> Column:
    """A text key that is never null and keeps null apart from every value."""
    return F.when(col.isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), col.cast("string")))


def row_hash(df: DataFrame, seed: int, first: str | None = None) -> Column:
    """A seeded hash of the row (or of column ``first`` alone), for orders
    that do not depend on how the rows are stored."""
    if first is not None:
        return F.xxhash64(F.lit(seed), F.col(first))
    plain = [f.name for f in df.schema if not isinstance(f.dataType, (T.MapType, T.VariantType))]
    return F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in plain])


def bucket_count(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    return max(1, math.ceil(rows / rows_per_bucket))


def numbered(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[str],
    position: str,
    group_size: str,
) -> DataFrame:
    """Adds each row's position (from 0) among the rows with the same
    ``keys``, ordered by ``bucket`` and then ``order``, and the group's size.

    The window runs per key and bucket; a table of one row per key and bucket
    supplies the rows before each bucket, so a key that holds most rows is
    numbered by many tasks.  Keys and bucket must not be null.
    """
    part = [*keys, bucket]
    totals = df.groupBy(*part).agg(F.count(F.lit(1)).alias("__in_bucket"))
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        *part,
        F.coalesce(F.sum("__in_bucket").over(earlier), F.lit(0)).alias("__before"),
        F.sum("__in_bucket").over(Window.partitionBy(*keys)).alias(group_size),
    )
    inside = Window.partitionBy(*part).orderBy(*order)
    return (
        df.withColumn("__inside", F.row_number().over(inside))
        .join(before, part)
        .withColumn(position, F.col("__before") + F.col("__inside") - 1)
        .drop("__before", "__inside")
    )
