"""Proportional stratified interleaving: shards of equal row counts that all
match the corpus mixture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeplane.llm.tables import bucket_count, group_key, numbered, read_corpus, row_hash

SHARDS = 16


def interleave_shards(
    docs: DataFrame,
    shards: int = SHARDS,
    stratum: str = "source",
    seed: int = 20260302,
) -> DataFrame:
    """Adds ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 within
    the shard) to every row of ``docs``.

    Rows are put in a seeded random order within their stratum and get the
    fraction of the stratum that lies before them.  Sorting all rows by that
    fraction interleaves the strata in proportion, so every contiguous cut
    holds each stratum's share, to within a row or so per stratum.  Shard sizes
    differ by one row at most.

    Rows with a null stratum form a stratum of their own.  Repeated rows are
    kept, each with its own slot.  Fewer rows than shards leave some shards
    empty; an empty table gives an empty result.  Existing columns named
    ``shard`` or ``slot`` are replaced.  The same rows and seed give the same
    shards however the table is stored.
    """
    docs = docs.drop("shard", "slot")
    buckets = bucket_count(docs.count())
    ranked = numbered(
        docs.withColumns({"__stratum": group_key(F.col(stratum)), "__hash": row_hash(docs, seed)}).withColumn(
            "__bucket", F.pmod("__hash", F.lit(buckets))
        ),
        ["__stratum"], "__bucket", ["__hash"], "__rank", "__stratum_rows",
    )
    fraction = (F.col("__rank") + 0.5) / F.col("__stratum_rows")
    placed = numbered(
        ranked.withColumns({"__fraction": fraction, "__all": F.lit(0)}).withColumn(
            "__bucket", F.floor(F.col("__fraction") * buckets)
        ),
        ["__all"], "__bucket", ["__fraction", "__hash"], "__position", "__rows",
    )
    shard = F.expr(f"__position * {shards} div __rows")
    first = F.expr(f"(shard * __rows + {shards - 1}) div {shards}")
    return (
        placed.withColumn("shard", shard.cast("int"))
        .withColumn("slot", F.col("__position") - first)
        .select(*docs.columns, "shard", "slot")
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, by equal row counts, with the size
    and checksum of its text so that a written shard can be verified."""
    text = F.coalesce("text", F.lit(""))
    narrow = read_corpus(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return interleave_shards(narrow).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
