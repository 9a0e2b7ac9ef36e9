"""How document filters interact: what each removes in every order of applying them."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surgeplane.llm.tables import read_corpus, stored
from surgeplane.llm.term_matrix import row_totals, term_matrix

#: What a document fails for.
SHORT, REPETITIVE, CAPITALS, SYMBOLS, COPY = FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
SYMBOL_PATTERN = "[#$%&*|]"


def failure_patterns(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Per value of ``part`` and set of failed filters: ``documents``, how many of
    them are labelled good (``good``) and toxic (``toxic``).

    ``failed`` holds the letters of the filters that a document fails: A, under 50
    words; B, distinct words under 65% of all; C, over 5% capitals from A to Z; D,
    one of ``#$%&*|``; E, a copy of another text.  Words and distinct words are the
    sums and entries of the rows of the corpus's document-term matrix.

    A null text counts as empty, a null ``part`` as an empty string.  Of the
    documents with one text, the one with the smallest id is no copy; rows without an
    id come last, and of rows that share the smallest id one is no copy.  A label
    counts if any of the rows for its id sets it.
    """
    text = F.coalesce("text", F.lit(""))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    flagged = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.md5(text)).alias("digest"),
        F.concat(
            F.when(capitals * 100 > F.length(text) * MAX_CAPITAL_PERCENT, CAPITALS).otherwise(""),
            F.when(text.rlike(SYMBOL_PATTERN), SYMBOLS).otherwise(""),
        ).alias("flags"),
        "text",
    )
    shards, _ = term_matrix(flagged)
    by_words = F.concat(
        F.when(F.col("n_words") < MIN_WORDS, SHORT).otherwise(""),
        F.when(F.col("n_distinct") * 100 < F.col("n_words") * MIN_DISTINCT_PERCENT, REPETITIVE).otherwise(""),
    )
    named = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("bigint")).alias("good"), F.max((F.col("toxic") == 1).cast("bigint")).alias("toxic")
    )
    rows = stored(
        row_totals(shards).select("doc_id", "part", "digest", F.concat(by_words, "flags").alias("failed"))
        .join(named, "doc_id", "left").fillna(0, ["good", "toxic"]),
        "filter-flags",
    )
    # Every document counts as a copy, then one of each text is moved to those that
    # are none.  So the copies of a frequent text never meet in one task.
    counts = [F.lit(1).cast("bigint").alias("documents"), "good", "toxic"]
    first = rows.groupBy("digest").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "part", "failed", "good", "toxic")).alias("first")
    ).select("first.*")
    is_copy = F.concat("failed", F.lit(COPY)).alias("failed")
    patterns = (
        rows.select("part", is_copy, *counts)
        .unionByName(first.select("part", "failed", *counts))
        .unionByName(first.select("part", is_copy, *[(-F.col(c)).alias(c) for c in ("good", "toxic")], F.lit(-1).cast("bigint").alias("documents")))
    )
    sums = patterns.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in ("documents", "good", "toxic")])
    return sums.where("documents > 0")


def order_effects(patterns: DataFrame, filters: Sequence[str] = FILTERS) -> DataFrame:
    """What each filter does at each step of every order of ``filters``, per part.

    ``kept`` documents are left after the step and ``removed`` go in it;
    ``redundant`` ones fail the filter but went earlier; ``unique_fails`` fail no
    other filter.  ``good_lost`` and ``toxic_lost`` are the labelled ones among the
    removed.  ``shapley`` sums what the filter removes over all orders.  An empty
    table has no parts and gives no rows.
    """
    orders = ",".join("".join(order) for order in permutations(filters))
    steps = patterns.withColumn("filter_order", F.explode(F.split(F.lit(orders), ","))).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(filters))))
    )
    letter = F.substr("filter_order", F.col("step"), F.lit(1))
    fails = F.contains("failed", letter)
    went = F.expr("translate(failed, substr(filter_order, 1, step - 1), '') <> failed")

    def total(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    effects = steps.groupBy("part", "filter_order", "step").agg(
        total("documents", ~fails & ~went).alias("kept"),
        total("documents", fails & ~went).alias("removed"),
        total("documents", fails & went).alias("redundant"),
        total("documents", F.col("failed") == letter).alias("unique_fails"),
        total("good", fails & ~went).alias("good_lost"),
        total("toxic", fails & ~went).alias("toxic_lost"),
    )
    same_filter = Window.partitionBy("part", letter)
    return effects.withColumn("shapley", F.sum("removed").over(same_filter))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The effect of every filter in every order, per source of the documents."""
    docs, labels = (read_corpus(spark, tables_dir, name) for name in ("documents", "labels"))
    return order_effects(failure_patterns(docs, labels))
