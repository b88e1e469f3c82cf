"""Plain-Python statements of the landing-file loads, used to check the Spark jobs.

They read the whole ``landing_files`` table into memory, which is fine for the
small test folders and is exactly what the Spark jobs avoid.
"""

from __future__ import annotations

import csv
import json
import math
import re
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

EVENT_CSV_COLUMNS = (
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "method", "page", "registration", "sessionId", "song",
    "status", "ts", "userId",
)
EVENT_TYPES = {
    "itemInSession": "int", "length": "double", "registration": "double", "sessionId": "bigint",
    "status": "int", "ts": "bigint", "userId": "bigint",
}
EVENT_COLUMNS = EVENT_CSV_COLUMNS[:16] + ("userAgent", "userId")
EVENT_COLUMNS = (
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "method", "page", "registration", "sessionId", "song", "status", "ts",
    "userAgent", "userId",
)
SONG_COLUMNS = (
    "num_songs", "artist_id", "artist_latitude", "artist_longitude", "artist_location",
    "artist_name", "song_id", "title", "duration", "year",
)
SONG_TYPES = {"num_songs": "int", "artist_latitude": "double", "artist_longitude": "double",
              "duration": "double", "year": "int"}


def landing_lines(sf_dir: str) -> list[tuple[str, int, str]]:
    t = pq.read_table(f"{sf_dir}/landing_files.parquet").to_pylist()
    return sorted((r["path"], r["line_no"], r["body"]) for r in t)


def csv_rows(lines, prefix="event_data/"):
    out = []
    for path, line_no, body in lines:
        if not path.startswith(prefix) or line_no == 1 or body == "":
            continue
        fields = next(csv.reader([body]))
        fields = (fields + [None] * 17)[:17]
        out.append(tuple(None if f in ("", None) else f for f in fields))
    return out


def _number(value, kind):
    """Converted value, or raise ValueError when the value is not acceptable for ``kind``."""
    if value is None:
        return None
    if isinstance(value, bool) or isinstance(value, (dict, list)):
        raise ValueError
    if isinstance(value, str):
        if value == "":
            return None
        try:
            d = Decimal(value.strip())
        except InvalidOperation:
            raise ValueError from None
    else:
        d = Decimal(str(value))
    if kind == "double":
        return float(d)
    if not d.is_finite() or d != d.to_integral_value():
        raise ValueError
    return int(d)


def json_records(lines, prefix, columns, types):
    """(accepted rows, rejects as (path, line_no, column_name, reason, raw))."""
    accepted, rejects = [], []
    for path, line_no, body in lines:
        if not path.startswith(prefix) or body.strip() == "":
            continue
        try:
            obj = json.loads(body)
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            rejects.append((path, line_no, None, "malformed", body))
            continue
        row, bad = [], None
        for c in columns:
            v = obj.get(c)
            if c in types:
                try:
                    row.append(_number(v, types[c]))
                except ValueError:
                    bad = bad or c
                    row.append(None)
            else:
                row.append(None if v is None else (v if isinstance(v, str) else json.dumps(v)))
        if bad:
            rejects.append((path, line_no, bad, "bad_value", body))
        else:
            accepted.append(tuple(row))
    return accepted, rejects


def kind_of(value, raw_text: str | None) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, str):
        return "string"
    if isinstance(value, dict):
        return "object"
    if isinstance(value, list):
        return "array"
    if isinstance(value, int) and raw_text is not None and re.fullmatch(r"-?[0-9]+", raw_text):
        return "integer"
    return "number" if not (isinstance(value, float) and math.isnan(value)) else "number"
