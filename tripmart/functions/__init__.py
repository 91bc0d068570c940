"""Column expressions shared by the operators (parsing, calendar, clock)."""

from tripmart.functions.parsing import (
    date_id,
    int32_from_text,
    is_layout_timestamp,
    local_timestamp_from_text,
    minute_code,
)

__all__ = [
    "date_id",
    "int32_from_text",
    "is_layout_timestamp",
    "local_timestamp_from_text",
    "minute_code",
]
