"""Form codes in workbook file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag_form(file: Column, forms) -> Column:
    """The longest form code that occurs in ``file`` (case-sensitive), else null."""
    out = None
    # Longest first, so the first hit is the longest match.
    for code in sorted(forms, key=lambda s: (-len(s), s)):
        hit = file.contains(code)
        out = F.when(hit, F.lit(code)) if out is None else out.when(hit, F.lit(code))
    return out if out is not None else F.lit(None).cast("string")
