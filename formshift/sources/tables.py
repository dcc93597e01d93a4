"""Table access and file-order positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def line_positions(
    df: DataFrame, file_col: str = "file_path", pos_col: str = "row_pos", block_col: str = "file_block_start"
) -> DataFrame:
    """Number rows 1, 2, ... in the order they were read from each file.

    ``df`` carries each row's file (``file_col``) and the start of the file
    split it was read from (``block_col``, from ``_metadata.file_block_start``).
    Rows of one split are read in order and get consecutive ids, so a row's
    position is its id's distance from the first id of its split plus the rows
    of the file's earlier splits. Those come from one small aggregate (a row
    per split) and a window over a file's splits, so a large file split across
    many tasks is numbered exactly, and no task gathers a whole file.
    """
    with_id = df.withColumn("__id", F.monotonically_increasing_id())
    splits = with_id.groupBy(file_col, block_col).agg(
        F.min("__id").alias("__first"), F.count(F.lit(1)).alias("__n")
    )
    earlier = Window.partitionBy(file_col).orderBy(block_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        file_col, block_col, "__first", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset")
    )
    return (
        with_id.join(offsets, [file_col, block_col])
        .withColumn(pos_col, F.col("__offset") + F.col("__id") - F.col("__first") + 1)
        .drop("__id", "__first", "__offset", block_col)
    )
