"""Generic DataFrame operators: keyed upserts, surrogate ids, top-k, checks."""

from tidewater.operators.fields import drop_duplicates, drop_fields, sql_step
from tidewater.operators.ids import with_surrogate_key
from tidewater.operators.keys import latest_per_key, upsert_by_key
from tidewater.operators.topk import top_k

__all__ = [
    "drop_duplicates",
    "drop_fields",
    "latest_per_key",
    "sql_step",
    "top_k",
    "upsert_by_key",
    "with_surrogate_key",
]
