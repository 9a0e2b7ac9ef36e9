"""Order-dependent operators that stay parallel when one key is hot.

A plain ``Window.partitionBy(key).orderBy(...)`` puts every row of a key in
one task; with three areas, or one area holding most rows, that is three
tasks for the whole history.  Here the order column is cut into fixed-width
buckets, the window runs per ``(key, bucket)``, and a small table of
per-bucket results (one row per key and bucket) supplies what came before
each bucket.  That table is itself cut into groups of buckets, so it may grow
with the data.  The join back uses the window's own partitioning, and AQE
broadcasts the bucket table when its measured size is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__seq_bucket"
_GROUP = "__seq_group"
# Buckets of one key whose results one task puts in order.
BUCKETS_PER_GROUP = 10_000
# Rows per bucket that ``bucket_width`` aims at.
ROWS_PER_BUCKET = 200_000


def bucket_width(df: DataFrame, order: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Width of time buckets, in microseconds, that hold about
    ``rows_per_bucket`` rows each, from the number of rows and the time they
    span.  It reads one column."""
    time = F.unix_micros(order)
    rows, first, last = df.agg(F.count(order), F.min(time), F.max(time)).head()
    return max(1, (last - first) * rows_per_bucket // rows) if rows else 1


def bucket_of(order: Column, width: int, is_time: bool = False) -> Column:
    """Fixed-width bucket of an order value (a number, or a timestamp with
    ``width`` in microseconds)."""
    value = F.unix_micros(order) if is_time else order
    # Never null (a null order value gets bucket -1), so the join back to the
    # bucket table adds no null filter to one side only, and both sides keep
    # the same plan and share one shuffle.
    return F.coalesce(F.floor(value / F.lit(width)).cast("long"), F.lit(-1).cast("long"))


def _group_of_bucket() -> Column:
    # Never null, for the same reason as the bucket itself.
    return F.coalesce(F.floor(F.col(_BUCKET) / BUCKETS_PER_GROUP).cast("long"), F.lit(-1).cast("long"))


def _bucketed(df: DataFrame, part: list[str], distinct: bool) -> DataFrame:
    # One shuffle by (key, bucket) serves everything after it: copies of a
    # row share key and bucket, so de-duplication needs no shuffle of its
    # own, and the windows and per-bucket totals are already clustered.
    clustered = df.repartition(*part)
    return clustered.distinct() if distinct else clustered


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: dict[str, str],
    width: int,
    is_time: bool = False,
    distinct: bool = False,
) -> DataFrame:
    """Adds, per row, the sum of each value column over the rows of the same
    key up to and including this one in ``order`` (which must be unique
    within a key once copies are gone).  ``values`` maps input column to
    output column; bucketing uses the first order column.  With
    ``distinct``, identical rows count once."""
    keys, order = list(keys), list(order)
    part = keys + [_BUCKET]
    with_bucket = _bucketed(df.withColumn(_BUCKET, bucket_of(F.col(order[0]), width, is_time)), part, distinct)

    totals = with_bucket.groupBy(*part).agg(
        *[F.sum(src).alias(f"__t_{dst}") for src, dst in values.items()]
    )
    grouped = totals.withColumn(_GROUP, _group_of_bucket())
    group_totals = grouped.groupBy(*keys, _GROUP).agg(*[F.sum(f"__t_{dst}").alias(f"__g_{dst}") for dst in values.values()])
    groups_before = Window.partitionBy(*keys).orderBy(_GROUP).rowsBetween(Window.unboundedPreceding, -1)
    buckets_before = Window.partitionBy(*keys, _GROUP).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    inside = grouped.select(
        *part, _GROUP, *[F.coalesce(F.sum(f"__t_{dst}").over(buckets_before), F.lit(0)).alias(f"__i_{dst}") for dst in values.values()]
    )
    outside = group_totals.select(
        *keys, _GROUP, *[F.coalesce(F.sum(f"__g_{dst}").over(groups_before), F.lit(0)).alias(f"__o_{dst}") for dst in values.values()]
    )
    carry = inside.join(outside, [*keys, _GROUP]).select(
        *part, *[(F.col(f"__i_{dst}") + F.col(f"__o_{dst}")).alias(f"__c_{dst}") for dst in values.values()]
    )

    upto = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = with_bucket.select(
        "*", *[F.sum(src).over(upto).alias(f"__w_{dst}") for src, dst in values.items()]
    )
    joined = within.join(carry, part)
    return joined.select(
        *df.columns,
        *[(F.col(f"__w_{dst}") + F.col(f"__c_{dst}")).alias(dst) for dst in values.values()],
    )


def previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str,
    width: int,
    distinct: bool = False,
) -> DataFrame:
    """Adds ``out``, the ``value`` of the previous row of the same key in
    ``order`` (unique within a key once copies are gone), and
    ``has_previous``.  Keys must not be null.  With ``distinct``, identical
    rows count once."""
    keys = list(keys)
    part = keys + [_BUCKET]
    with_bucket = _bucketed(df.withColumn(_BUCKET, bucket_of(F.col(order), width)), part, distinct)

    last = with_bucket.groupBy(*part).agg(F.max_by(F.col(value), F.col(order)).alias("__last"))
    grouped = last.withColumn(_GROUP, _group_of_bucket())
    group_last = grouped.groupBy(*keys, _GROUP).agg(F.max_by("__last", _BUCKET).alias("__last"))
    by_group = Window.partitionBy(*keys).orderBy(_GROUP)
    by_bucket = Window.partitionBy(*keys, _GROUP).orderBy(_BUCKET)
    outside = group_last.select(
        *keys, _GROUP, F.lag("__last").over(by_group).alias("__outer"), F.lag(_GROUP).over(by_group).isNotNull().alias("__has_outer")
    )
    first_in_group = F.lag(_BUCKET).over(by_bucket).isNull()
    inside = grouped.select(*part, _GROUP, F.lag("__last").over(by_bucket).alias("__inner"), first_in_group.alias("__opens"))
    carry = inside.join(outside, [*keys, _GROUP]).select(
        *part,
        F.when(F.col("__opens"), F.col("__outer")).otherwise(F.col("__inner")).alias("__carry"),
        (~F.col("__opens") | F.col("__has_outer")).alias("__has_carry"),
    )

    inside = Window.partitionBy(*part).orderBy(order)
    within = with_bucket.select(
        "*",
        F.lag(value).over(inside).alias("__prev"),
        (F.row_number().over(inside) == 1).alias("__first"),
    )
    joined = within.join(carry, part)
    return joined.select(
        *df.columns,
        F.when(F.col("__first"), F.col("__carry")).otherwise(F.col("__prev")).alias(out),
        F.when(F.col("__first"), F.col("__has_carry")).otherwise(F.lit(True)).alias("has_previous"),
    )


def as_of(
    asks: DataFrame,
    facts: DataFrame,
    key: str,
    time: str,
    ties: Sequence[str],
    values: Sequence[str],
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Adds to every row of ``asks`` the ``values`` of the latest row of ``facts``
    with the same ``key`` whose ``time`` is not after its own; null where there is
    none.  Among facts of equal time the greatest by ``ties`` counts.

    Both sides are put in one order and cut into time buckets, so a key that holds
    most rows is searched by many tasks.  Keys must not be null."""
    in_order = F.struct(time, *ties)
    told = facts.select(key, time, F.struct(*values).alias("__fact"), in_order.alias("__order"), F.lit(False).alias("__asks"))
    both = asks.withColumn("__asks", F.lit(True)).unionByName(told, allowMissingColumns=True)
    width = bucket_width(both.select(time), time, rows_per_bucket)
    both = both.withColumn(_BUCKET, bucket_of(F.col(time), width, is_time=True)).repartition(key, _BUCKET)

    # The last fact of each bucket, and for each bucket the last one before it.
    last = F.max_by("__fact", F.when(~F.col("__asks"), F.col("__order"))).alias("__last")
    buckets = both.groupBy(key, _BUCKET).agg(last).withColumn(_GROUP, _group_of_bucket())
    filled = F.when(F.col("__last").isNotNull(), F.col(_BUCKET))
    groups = buckets.groupBy(key, _GROUP).agg(F.max_by("__last", filled).alias("__last"))

    def before(order: str, *parts: str) -> Column:
        earlier = Window.partitionBy(*parts).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.last("__last", ignorenulls=True).over(earlier)

    outside = groups.select(key, _GROUP, before(_GROUP, key).alias("__outer"))
    inside = buckets.select(key, _GROUP, _BUCKET, before(_BUCKET, key, _GROUP).alias("__inner"))
    carry = inside.join(outside, [key, _GROUP]).select(key, _BUCKET, F.coalesce("__inner", "__outer").alias("__carry"))

    # At equal times a fact comes before the rows that ask.
    upto = Window.partitionBy(key, _BUCKET).orderBy(time, "__asks", "__order").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("__found", F.last("__fact", ignorenulls=True).over(upto)).where("__asks").join(carry, [key, _BUCKET])
    answer = F.coalesce("__found", "__carry")
    return found.select(*asks.columns, *[answer[v].alias(v) for v in values])
