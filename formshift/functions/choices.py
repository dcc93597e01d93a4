"""Choice lists of a data dictionary: ``1, Yes | 0, No`` in one cell."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The choice list every yes/no field carries.
YESNO_CHOICES = "1, Yes | 0, No"


def default_choices(field_type: Column, choices: Column, yesno_type: str = "yesno") -> Column:
    """Give yes/no fields the standard choice list; other fields keep theirs."""
    return F.when(field_type == F.lit(yesno_type), F.lit(YESNO_CHOICES)).otherwise(choices)


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def split_choices(choices: Column) -> tuple[Column, Column]:
    """Split a choice list into (levels, labels), each joined with `` | ``.

    Items are split on ``|`` and trimmed; each item is cut at its first ``, ``.
    An item without ``, `` is its own level and its label prints as ``NA``.
    Null or empty input gives two nulls.
    """
    items = F.transform(F.split(choices, r"\|"), _trim)
    levels = F.transform(items, lambda x: _trim(F.split(x, ", ", 2)[0]))
    labels = F.transform(
        items, lambda x: F.when(F.size(F.split(x, ", ", 2)) > 1, _trim(F.element_at(F.split(x, ", ", 2), 2)))
    )
    blank = choices.isNull() | (choices == "")
    return (
        F.when(~blank, F.array_join(levels, " | ", "NA")),
        F.when(~blank, F.array_join(labels, " | ", "NA")),
    )
