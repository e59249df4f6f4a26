"""Column expressions shared by the jobs (all built-in Spark functions)."""

from fareline.functions.casts import (
    fill_null, money, money_mean, money_sum, money_total, safe_cast, strict_cast, whole_int,
)
from fareline.functions.codes import VENDOR_NAMES, map_codes, snake_case, surrogate_key, vendor_name
from fareline.functions.timefns import (
    duration_hours, duration_minutes, epoch_seconds, format_text, instant_to_millis,
    millis_to_instant, month_start, parse_text_utc, truncate_time, ts_lit,
)

__all__ = [
    "fill_null", "money", "money_mean", "money_sum", "money_total", "safe_cast", "strict_cast", "whole_int",
    "VENDOR_NAMES", "map_codes", "snake_case", "surrogate_key", "vendor_name",
    "duration_hours", "duration_minutes", "epoch_seconds", "format_text", "instant_to_millis",
    "millis_to_instant", "month_start", "parse_text_utc", "truncate_time", "ts_lit",
]
