"""Column expressions: areas, roles, prices, JSON coding, media types."""

from surgeplane.functions.areas import area_index, area_name, classify_area
from surgeplane.functions.json_codec import (
    decode_positions,
    encode_position,
    parse_bare_number,
    render_rate,
)
from surgeplane.functions.media import is_json_media_type
from surgeplane.functions.pricing import raw_rate, surge_rate

__all__ = [
    "area_index",
    "area_name",
    "classify_area",
    "decode_positions",
    "encode_position",
    "is_json_media_type",
    "parse_bare_number",
    "raw_rate",
    "render_rate",
    "surge_rate",
]
