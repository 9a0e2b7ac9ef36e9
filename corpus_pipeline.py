"""The corpus pipeline: from raw documents to training shards.

Each stage takes the session, the documents that the stage before it kept, and
the folder with the other tables, and returns the documents that go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surgeplane.llm.contamination import drop_contaminated
from surgeplane.llm.mixing import mixed_documents
from surgeplane.llm.ngram_join import keep_one_of_each
from surgeplane.llm.quality import keep_good_documents
from surgeplane.llm.sharding import interleave_shards
from surgeplane.llm.tables import read_corpus, stored


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    return keep_good_documents(docs, read_corpus(spark, tables_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return keep_one_of_each(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(docs, read_corpus(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source has its share of words."""
    return mixed_documents(docs)


def training_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every row of the mix with its shard and slot."""
    return interleave_shards(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mix", source_mix),
    ("sharding", training_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table.  Each result is written to the
    shared folder and read again, so a lost executor never repeats a stage."""
    docs = read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
