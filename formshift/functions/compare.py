"""Field comparison used by the dictionary comparison and the drift audit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Annotation text that makes a field exempt from comparison.
CURRENT_INSTANCE = "[current-instance]='1'"


def field_differs(
    a: Column, b: Column, ignore_text: str | None = CURRENT_INSTANCE, ignore_regex: str | None = None
) -> Column:
    """True unless identical, both null or empty, or either contains
    ``ignore_text`` or matches ``ignore_regex``."""
    x = F.coalesce(a, F.lit(""))
    y = F.coalesce(b, F.lit(""))
    out = x != y
    if ignore_text:
        out = out & ~x.contains(ignore_text) & ~y.contains(ignore_text)
    if ignore_regex:
        out = out & ~x.rlike(ignore_regex) & ~y.rlike(ignore_regex)
    return out
