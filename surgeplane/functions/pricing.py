"""The surge price of an area from its demand/supply ratio.

raw = base * (1 + sensitivity * (customers / contractors - 1)), in doubles and
in exactly this order (simplifying the formula changes the last bits), and
the published rate is raw floored at the base price, with no cap and no
rounding.  Callers must only price areas with at least one contractor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from surgeplane.config import BASE_PRICE, SENSITIVITY


def raw_rate(
    customers: Column,
    contractors: Column,
    base: float = BASE_PRICE,
    sensitivity: float = SENSITIVITY,
) -> Column:
    ratio = customers.cast("double") / contractors.cast("double")
    return F.lit(float(base)) * (F.lit(1.0) + F.lit(float(sensitivity)) * (ratio - F.lit(1.0)))


def surge_rate(
    customers: Column,
    contractors: Column,
    base: float = BASE_PRICE,
    sensitivity: float = SENSITIVITY,
) -> Column:
    return F.greatest(F.lit(float(base)), raw_rate(customers, contractors, base, sensitivity))
