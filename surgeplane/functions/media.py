"""Media type check of a report submission."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json_media_type(content_type: Column) -> Column:
    """True for application/json in any letter case, with or without
    parameters such as a charset; false for null or any other type."""
    essence = F.lower(F.trim(F.substring_index(content_type, ";", 1)))
    return F.coalesce(essence == F.lit("application/json"), F.lit(False))
