"""Column expressions shared by the jobs."""

from touchline.functions.casts import (
    lenient_cast,
    to_bigint,
    to_boolean,
    to_double_array,
    to_float,
    to_int,
    to_string,
)
from touchline.functions.datetime import (
    clock_ms,
    concat_date_time,
    fifteen_minute_interval,
    match_datetime,
    parse_wall_clock_utc,
    period_offset_ms,
)
from touchline.functions.paths import (
    file_name,
    file_stem,
    is_selected_json,
    match_id_from_path,
    parent_folder,
    source_url,
    target_path,
)

__all__ = [
    "clock_ms", "concat_date_time", "fifteen_minute_interval", "file_name", "file_stem",
     "is_selected_json", "lenient_cast", "match_datetime",
    "match_id_from_path", "parent_folder", "parse_wall_clock_utc", "period_offset_ms",
    "source_url", "target_path", "to_bigint", "to_boolean", "to_double_array", "to_float",
    "to_int", "to_string",
]
