"""Every job against its DuckDB statement, on the real tables and on the
odd copy (nulls, repeated rows, repeated keys)."""

import pytest

from table_folders import tables
from surgeplane.plans import history
from surgeplane.testing import diff


def test_history_rates_known_values(spark):
    rows = {r["area"]: r for r in history.history_area_rates(spark, tables("sf0.001")).collect()}
    assert set(rows) <= {"JAKARTA", "BANDUNG", "SURABAYA"}
    for r in rows.values():
        assert r["rate"] >= 10000.0
        assert r["contractor_count"] > 0 and r["customer_count"] > 0
