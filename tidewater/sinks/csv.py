"""Fully quoted CSV output."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_quoted_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header, every field in double quotes and inner quotes doubled.

    Leading and trailing blanks are kept. The output is a folder of part files,
    written in parallel.
    """
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("quoteAll", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
