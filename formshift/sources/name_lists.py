"""Name lists: one variable name per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formshift.sources.tables import line_positions


def _strip(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def read_name_list(spark: SparkSession, path: str, lower: bool = False) -> DataFrame:
    """Read names, one per line, trimmed; lower-cased for an output order.

    Returns ``(line_no, name)``; line numbers are taken at the scan.
    """
    df = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("file_block_start")
    )
    df = line_positions(df, pos_col="line_no")
    name = _strip(F.col("value"))
    return df.select("line_no", (F.lower(name) if lower else name).alias("name"))


def names_from_table(df: DataFrame, lower_lists=("output_order",)) -> DataFrame:
    """``(list_name, line_no, line)`` rows -> ``(list_name, line_no, name)``."""
    name = _strip(F.col("line"))
    return df.select(
        "list_name",
        "line_no",
        F.when(F.col("list_name").isin(*lower_lists), F.lower(name)).otherwise(name).alias("name"),
    )
