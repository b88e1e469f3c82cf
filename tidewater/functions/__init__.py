"""Scalar column functions shared by the jobs (all JVM-side built-ins)."""

from tidewater.functions.time import (
    calendar_parts,
    epoch_ms_to_date,
    epoch_ms_to_timestamp,
    weekday_name,
    weekday_number,
)
from tidewater.functions.values import coerce, has_prefix, head, json_path, rounded_ratio

__all__ = [
    "calendar_parts",
    "coerce",
    "epoch_ms_to_date",
    "epoch_ms_to_timestamp",
    "has_prefix",
    "head",
    "json_path",
    "rounded_ratio",
    "weekday_name",
    "weekday_number",
]
