"""Landing files as lines: one row per line with its file path and line number.

Every landing reader works on a DataFrame of ``(path, line_no, body)``: the shape
``spark.read.text`` gives a folder of text files once each line carries its file
and position. Parsing is then an ordinary projection that Spark spreads over all
lines of all files, however the files are sized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_landing_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every file below ``root`` as ``(path, line_no, body)``; paths relative to ``root``.

    Line numbers count from 1 within each file. A large file is read as several
    blocks by several tasks, so numbering never funnels a file through one task:
    each block's lines are counted (one small row per block), the counts of earlier
    blocks of the same file give the block's first line number, and a line's
    position inside its block comes from the order in which its task read it.
    """
    base = root.rstrip("/") + "/"
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .text(root)
        .select(
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_pos"),
            F.col("value").alias("body"),
        )
    )
    blocks = raw.groupBy("_file", "_block").agg(
        F.min("_pos").alias("_first_pos"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "_file", "_block", "_first_pos", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    numbered = raw.join(offsets, ["_file", "_block"])
    return numbered.select(
        F.regexp_replace(F.col("_file"), r"^.*?\Q" + base.replace("file://", "") + r"\E", "").alias("path"),
        (F.col("_before") + F.col("_pos") - F.col("_first_pos") + F.lit(1)).cast("int").alias("line_no"),
        "body",
    )


def under(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of files whose path starts with ``prefix`` (pushed to the scan as a prefix filter)."""
    return lines.where(F.col("path").startswith(prefix))


def directory(path_col: str = "path") -> F.Column:
    """The directory part of a path, up to and including the last ``/``."""
    return F.regexp_extract(F.col(path_col), r"^(.*/)", 1)
