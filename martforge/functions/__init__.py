"""Column expressions shared by the jobs: hashing, text, dates and casts."""

from martforge.functions.casts import strict_double, strict_long
from martforge.functions.dates import (
    SHOP_TIME_ZONE,
    local_date,
    parse_birth_date,
    parse_instant,
    parse_iso_date,
    utc_offset_minutes,
    wall_clock,
    wall_clock_text,
)
from martforge.functions.hashing import content_hash, json_string, python_float_text, record_json
from martforge.functions.text import capitalize, normalize_name, normalized_names

__all__ = [
    "SHOP_TIME_ZONE", "capitalize", "content_hash", "json_string", "local_date",
    "normalize_name", "normalized_names", "parse_birth_date", "parse_instant",
    "parse_iso_date", "python_float_text", "record_json", "strict_double", "strict_long",
    "utc_offset_minutes", "wall_clock", "wall_clock_text",
]
