"""CSV records: parsed from landing lines, or read from a folder of CSV files.

Fields are comma separated; a quoted field may hold commas, and a doubled quote
inside it stands for one quote. An empty field is null; all other text is kept
exactly (no trimming, numbers stay as written).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {"escape": '"', "quote": '"', "sep": ","}


def _text_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def parse_csv_lines(
    lines: DataFrame, columns: Sequence[str], header: bool = True, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse ``(path, line_no, body)`` lines into text columns mapped by position.

    With ``header`` line 1 of every file is skipped; empty lines are skipped.
    ``keep`` carries line columns (such as ``path`` and ``line_no``) along.
    """
    data = lines.where(F.col("body") != F.lit(""))
    if header:
        data = data.where(F.col("line_no") > F.lit(1))
    parsed = F.from_csv(F.col("body"), _text_schema(columns).simpleString(), CSV_OPTIONS)
    # Spreading the parsed record through a generator keeps later filters on its
    # fields above the parse, so each line is parsed once however it is filtered.
    return data.select(*keep, F.inline(F.array(parsed)))


def read_csv_dir(spark: SparkSession, root: str, columns: Sequence[str]) -> DataFrame:
    """Every CSV file below ``root``, header skipped, all columns as text."""
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("header", "true")
        .option("recursiveFileLookup", "true")
        .schema(_text_schema(columns))
        .csv(root)
    )
