"""Report tables: comparison and audit sections, dated and split by form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_report(sections: dict, path: str, run_date: str, fmt: str = "parquet", mode: str = "append") -> dict:
    """Write each section as its own dataset under ``path/<section>``.

    Rows are split by ``run_date`` and, where the section has one, by ``form``.
    Returns section name -> written path.
    """
    out = {}
    for name, df in sections.items():
        df = df.withColumn("run_date", F.lit(run_date))
        parts = ["run_date"] + (["form"] if "form" in df.columns else [])
        target = f"{path.rstrip('/')}/{name}"
        writer = df.write.mode(mode).partitionBy(*parts).format(fmt)
        if fmt == "csv":
            writer = writer.option("header", True).option("escape", '"')
        writer.save(target)
        out[name] = target
    return out


def write_report_table(
    table: DataFrame, path: str, run_date: str, by=("section",), fmt: str = "parquet", mode: str = "append"
) -> str:
    """Write a long report table (one row per report row, a ``section`` column
    naming its section) in one pass, split by ``by`` columns, then
    ``run_date`` and, where the table has one, ``form``. Each section lands in
    its own folder, so a reader of one section reads only its files.
    Returns the written path.
    """
    df = table.withColumn("run_date", F.lit(run_date))
    parts = [*by, "run_date"] + (["form"] if "form" in df.columns else [])
    writer = df.write.mode(mode).partitionBy(*parts).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True).option("escape", '"')
    target = path.rstrip("/")
    writer.save(target)
    return target
