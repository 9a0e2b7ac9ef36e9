"""Reports: one row per report, role matching, and per-area counts.

Counting is the heart of the pricing job.  A report is narrowed to
``(id..., area_idx, is_contractor)`` before anything shuffles, so the only
wide exchange is the de-duplication by report id (copies of a report may sit
in different files), and the per-area aggregate that follows is combined on
the map side: each task sends at most one row per area.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgeplane.config import BASE_PRICE, CONTRACTOR, CUSTOMER, DEFAULT_AREAS, ROLES, SENSITIVITY, AreaRule
from surgeplane.functions.areas import area_index, area_name
from surgeplane.functions.pricing import raw_rate, surge_rate
from surgeplane.operators.copies import drop_copies

EVENT_ID = ("event_id",)


def one_per_report(df: DataFrame) -> DataFrame:
    """Keeps one row of each report (its copies are identical rows)."""
    return drop_copies(df)


def counted_reports(
    df: DataFrame,
    ids: Sequence[str] = EVENT_ID,
    rule: AreaRule = DEFAULT_AREAS,
    keep: Sequence[str] = (),
    dedup: bool = True,
) -> DataFrame:
    """``(ids..., area_idx, is_contractor, keep...)`` for each report whose type
    matches a role, one row per report (``dedup=False`` leaves copies for a
    caller that removes them after its own shuffle).

    Copies of a report are identical, so the narrow rows are de-duplicated
    whole: the aggregate keys on every column and keeps no buffers."""
    # The null check is implied by the match; stated, it reaches the parquet
    # reader as a pushed filter.
    matches = F.col("type").isNotNull() & F.lower(F.col("type")).isin(*ROLES)
    narrow = df.where(matches).select(
        *ids,
        area_index(F.col("longitude"), F.col("latitude"), rule).alias("area_idx"),
        (F.lower(F.col("type")) == F.lit(CONTRACTOR)).alias("is_contractor"),
        *keep,
    )
    return narrow.distinct() if dedup else narrow


def area_counts(reports: DataFrame, rule: AreaRule = DEFAULT_AREAS, by: Sequence[str] = ()) -> DataFrame:
    """``(area, by..., contractor_count, customer_count)`` for every area with a
    counted report.  One aggregate with two conditional counts replaces the
    join of two count tables: an area has a row on each side exactly when
    its count there is positive."""
    return reports.groupBy("area_idx", *by).agg(
        F.count_if(F.col("is_contractor")).alias("contractor_count"),
        F.count_if(~F.col("is_contractor")).alias("customer_count"),
    ).select(
        area_name(F.col("area_idx"), rule).alias("area"),
        *by,
        "contractor_count",
        "customer_count",
    )


def role_counts(reports: DataFrame, rule: AreaRule = DEFAULT_AREAS) -> DataFrame:
    """``(role, area, count)`` per role and area with at least one report."""
    return reports.groupBy("is_contractor", "area_idx").count().select(
        role_name(F.col("is_contractor")).alias("role"),
        area_name(F.col("area_idx"), rule).alias("area"),
        "count",
    )


def role_name(is_contractor: Column) -> Column:
    """'contractor' or 'customer' from the role flag of a counted report."""
    return F.when(is_contractor, F.lit(CONTRACTOR)).otherwise(F.lit(CUSTOMER))


def supplied_and_demanded(counts: DataFrame) -> DataFrame:
    """Areas with both roles: the inner join of the two count tables."""
    return counts.where((F.col("contractor_count") > 0) & (F.col("customer_count") > 0))


def one_sided(counts: DataFrame) -> DataFrame:
    """Areas with reports of one role only; they get no rate."""
    return counts.where((F.col("contractor_count") == 0) != (F.col("customer_count") == 0))


def price(
    counts: DataFrame,
    base: float = BASE_PRICE,
    sensitivity: float = SENSITIVITY,
    with_raw: bool = False,
) -> DataFrame:
    """Adds ``rate`` (and ``raw_rate``/``floored`` when asked) to areas that
    have both roles; other areas are dropped before dividing."""
    both = supplied_and_demanded(counts)
    customers, contractors = F.col("customer_count"), F.col("contractor_count")
    if not with_raw:
        return both.withColumn("rate", surge_rate(customers, contractors, base, sensitivity))
    raw = raw_rate(customers, contractors, base, sensitivity)
    return (
        both.withColumn("raw_rate", raw)
        .withColumn("rate", F.greatest(F.lit(float(base)), F.col("raw_rate")))
        .withColumn("floored", F.col("raw_rate") < F.lit(float(base)))
    )
