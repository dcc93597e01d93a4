"""A join that spreads the rows of very frequent keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_frequent_keys(rows: DataFrame, table: DataFrame, keys: list[str], frequent: Column) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which holds each key once.

    Rows of a key marked ``frequent``, a condition on ``table``, stay in the task
    that reads them and get a broadcast copy of its entry; all others meet by
    shuffle. Callers mark keys that hold more than a fixed share of all rows, so
    the copy never has more entries than that share allows.
    """
    large = F.broadcast(table.where(frequent))
    others = rows.join(F.broadcast(table.where(frequent).select(keys)), keys, "left_anti")
    return rows.join(large, keys).unionByName(others.join(table.where(~frequent), keys))
