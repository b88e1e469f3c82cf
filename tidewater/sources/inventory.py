"""Layout and shape of a landing area, computed as aggregates over its lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def path_prefix(depth: int, path_col: str = "path") -> Column:
    """The first ``depth`` directory segments of a path joined by ``/`` (all of them if fewer)."""
    parts = F.split(F.col(path_col), "/")
    dirs = F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))
    return F.array_join(F.slice(dirs, 1, depth), "/")


def source_inventory(lines: DataFrame, depth: int = 2) -> DataFrame:
    """Per prefix: distinct files, non-empty records, bytes (UTF-8 length plus newline) and a sample.

    The sample is the body of the first non-empty line by (path, line number); it
    is chosen by a ``min`` aggregate, so no prefix is ever gathered into one task.
    """
    non_empty = F.col("body") != F.lit("")
    first = F.struct(F.col("path"), F.col("line_no"), F.col("body"))
    return (
        lines.groupBy(path_prefix(depth).alias("prefix"))
        .agg(
            F.countDistinct("path").alias("files"),
            F.count_if(non_empty).alias("records"),
            F.sum(F.octet_length("body") + F.lit(1)).cast("long").alias("bytes"),
            F.min(F.when(non_empty, first)).alias("_first"),
        )
        .select("prefix", "files", "records", "bytes", F.col("_first.body").alias("sample"))
    )


def object_values(body: Column) -> Column:
    """The top-level keys and values of a line, or null if it is not a single JSON object.

    The parser ignores what follows a complete value, so the text is also looked at as the
    first element of an array, whose second one is only there if nothing cut it off.
    """
    end = F.xxhash64(body).cast("string")
    alone = F.get_json_object(F.concat(F.lit("["), body, F.lit(',"'), end, F.lit('"]')), "$[1]") == end
    return F.when(alone, F.from_json(body, "map<string,variant>", {"allowSingleQuotes": "false"}))


def inferred_columns(lines: DataFrame) -> DataFrame:
    """The columns that JSON lines ask for, per ``folder``: ``column_name``, ``data_type``, ``keys``.

    Keys that differ only in letter case, listed in ``keys``, form one column, named in lower
    case. Its type holds all its non-null values: ``bigint`` for whole numbers of 64 bits,
    ``double`` for numbers, ``boolean``, and ``string`` for all else. Schemas are merged like
    any aggregate, in part before rows move, so the order of files and lines changes nothing.
    """
    entries = lines.select("folder", F.explode_outer(object_values(F.col("body"))).alias("key", "value")).where("key is not null")
    merged = entries.groupBy("folder", F.lower("key").alias("column_name")).agg(
        F.schema_of_variant_agg("value").alias("merged"), F.sort_array(F.collect_set("key")).alias("keys")
    )
    kind = (
        F.when(F.col("merged") == "BIGINT", "bigint")
        .when(F.col("merged").rlike("^(DECIMAL|DOUBLE|FLOAT)"), "double")
        .when(F.col("merged") == "BOOLEAN", "boolean")
        .otherwise("string")
    )
    return merged.select("folder", "column_name", kind.alias("data_type"), "keys")


def inferred_rows(lines: DataFrame, columns: Sequence[tuple[str, str, Sequence[str]]]) -> DataFrame:
    """One row per line that is a single JSON object, with (name, type, keys) ``columns``.

    A string column holds other values as their JSON text. Where an object has several keys
    of a column, the first non-null value in the order of the spellings counts.
    """
    rows = lines.select(F.explode(F.array(object_values(F.col("body")))).alias("v")).where("v is not null")
    value = lambda key, kind: F.variant_get(F.try_element_at("v", F.lit(key)), "$", kind)
    return rows.select(*[F.coalesce(*[value(k, kind) for k in keys]).alias(name) for name, kind, keys in columns])


def _kind(schema: Column, raw: Column) -> Column:
    """Value kind from a variant's schema name and the value's JSON text."""
    numeric = schema.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)")
    return (
        F.when(schema == "VOID", "null")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "STRING", "string")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .when(numeric & raw.rlike(r"^-?[0-9]+$"), "integer")
        .when(numeric, "number")
        .otherwise(F.lower(schema))
    )


def key_inventory(lines: DataFrame, folder_depth: int = 2) -> DataFrame:
    """Per folder and top-level JSON key (case kept): objects holding it and the value kinds seen.

    Kinds are ``string``, ``integer`` (a whole number written without fraction or
    exponent), ``number``, ``boolean``, ``null``, ``object`` and ``array``. Lines that
    are not a single JSON object are left out. An object that repeats a key counts once.
    """
    folder = F.array_join(F.slice(F.split(F.col("path"), "/"), 1, folder_depth), "/")
    parsed = lines.select(
        folder.alias("folder"),
        F.col("body"),
        object_values(F.col("body")).alias("_v"),
        F.from_json("body", "map<string,string>").alias("_s"),
    )
    # A line that is not one JSON object parses to null and yields a single row with
    # a null key, dropped below; an outer explode keeps the optimizer from adding a
    # filter that would parse every line a second time.
    entries = parsed.select(
        "folder", "_s", F.map_keys("_v").alias("_keys"), F.posexplode_outer("_v").alias("_at", "json_key", "_value")
    ).where(F.col("json_key").isNotNull())
    described = entries.select(
        "folder",
        "json_key",
        (F.array_position("_keys", F.col("json_key")) == F.col("_at") + 1).alias("_first"),
        F.schema_of_variant(F.col("_value")).alias("_schema"),
        F.try_element_at(F.col("_s"), F.col("json_key")).alias("_text"),
    )
    kinds = described.select("folder", "json_key", "_first", _kind(F.col("_schema"), F.col("_text")).alias("kind"))
    return kinds.groupBy("folder", "json_key").agg(
        F.count_if("_first").alias("records"),
        F.sort_array(F.collect_set("kind")).alias("kinds"),
    )
