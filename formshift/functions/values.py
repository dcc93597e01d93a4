"""Scalar expressions over record values, as Spark SQL expression text.

Wide projections (hundreds of target columns) are built as SQL text and handed
to ``selectExpr`` in one call, which keeps plan construction cheap on the
driver; evaluation is ordinary Catalyst code either way. :func:`column` turns
any of these texts into a ``Column``.

Targets of a migration are always text. Numbers print without a decimal point
when they are whole, so a double holding 3.0 prints as ``3``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formshift.profile import MISSING_TOKENS

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOATING = (T.FloatType, T.DoubleType)

# Largest double below 2**63, so whole doubles in range print through a long.
LONG_LIMIT = "9.2233720368547748E18D"
INFINITY = "CAST('Infinity' AS DOUBLE)"
NULL_TEXT = "CAST(NULL AS STRING)"

# Whitespace stripped from cell edges: ASCII and Unicode spaces.
_WS = r"[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def column(sql: str) -> Column:
    return F.expr(sql)


def ident(name: str) -> str:
    """A quoted column name."""
    return "`" + name.replace("`", "``") + "`"


def string(s: str) -> str:
    """A SQL string literal."""
    escaped = (
        s.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n").replace("\r", "\\r").replace("\t", "\\t")
    )
    return f"'{escaped}'"


def number(v: float) -> str:
    """A double literal."""
    return f"CAST({string(repr(float(v)))} AS DOUBLE)"


def is_numeric_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, _NUMERIC)


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, _FLOATING)


def null_if_missing(e: str, tokens=MISSING_TOKENS) -> str:
    """Null where the whole value is one of the missing-value texts."""
    return f"CASE WHEN {e} IN ({', '.join(string(t) for t in tokens)}) THEN NULL ELSE {e} END"


def finite_or_null(e: str) -> str:
    """Null for NaN and +/- infinity; other values unchanged."""
    return f"CASE WHEN isnan({e}) OR abs({e}) = {INFINITY} THEN NULL ELSE {e} END"


def number_text(e: str, dtype: T.DataType, nonfinite_null: bool = False) -> str:
    """Print a value as text; whole numbers have no decimal point or exponent.

    For floating-point values NaN and infinities fail both numeric branches and
    reach the last one, which prints them (``NaN``, ``Infinity``) or, with
    ``nonfinite_null``, makes them null; so the common case tests each value
    only once or twice.
    """
    if isinstance(dtype, T.StringType):
        return e
    if isinstance(dtype, _INTEGRAL):
        return f"CAST({e} AS STRING)"
    if isinstance(dtype, _FLOATING):
        d = f"CAST({e} AS DOUBLE)"
        # Twelve decimals, then trailing zeros and a bare point removed.
        fractional = f"regexp_replace(CAST(CAST({d} AS DECIMAL(38,12)) AS STRING), {string(r'\.?0+$')}, '')"
        last = f"CAST({d} AS STRING)"
        if nonfinite_null:
            last = f"CASE WHEN isnan({d}) OR abs({d}) = {INFINITY} THEN NULL ELSE {last} END"
        return (
            f"CASE WHEN abs({d}) < {LONG_LIMIT} AND {d} = CAST(CAST({d} AS BIGINT) AS DOUBLE) "
            f"THEN CAST(CAST({d} AS BIGINT) AS STRING) "
            f"WHEN abs({d}) < 1.0E25D THEN {fractional} "
            f"ELSE {last} END"
        )
    if isinstance(dtype, T.DecimalType):
        return f"regexp_replace(regexp_replace(CAST({e} AS STRING), {string(r'(\.\d*?)0+$')}, '$1'), {string(r'\.$')}, '')"
    return f"CAST({e} AS STRING)"


def value_text(e: str, dtype: T.DataType, tokens=MISSING_TOKENS) -> str:
    """Text of a record value with missing-value texts, NaN and infinities null."""
    if isinstance(dtype, T.StringType):
        return null_if_missing(e, tokens)
    if isinstance(dtype, _FLOATING):
        return number_text(e, dtype, nonfinite_null=True)
    return number_text(e, dtype)


def _as_number(text: str):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def key_matches(e: str, dtype: T.DataType, key, tokens=MISSING_TOKENS) -> str:
    """Does a record value equal a rule key?

    A null key (or a missing-value text) matches a missing value. On numeric
    columns keys compare as numbers, so ``1.0`` matches ``1`` and a key that is
    not a number never matches; on text columns they compare as exact text.
    """
    if key is None or key in tokens:
        if isinstance(dtype, _FLOATING):
            return f"({e} IS NULL OR isnan({e}))"
        return f"({e} IS NULL)"
    if is_numeric_type(dtype):
        v = _as_number(key.strip())
        if v is None or v != v or v in (float("inf"), float("-inf")):
            return "false"
        return f"(CAST({e} AS DOUBLE) = {number(v)})"
    return f"({number_text(e, dtype)} = {string(key)})"


def zero_pad(e: str, width: int = 3) -> str:
    """Round half to even and print with leading zeros to ``width`` characters.

    The sign counts as a character and values are never truncated, so 2.5
    gives ``002``, -5 gives ``-05`` and 1234 stays ``1234``.
    """
    n = f"bround(CAST({e} AS DOUBLE), 0)"
    return (
        f"CASE WHEN {n} IS NOT NULL AND NOT isnan({n}) AND abs({n}) < {LONG_LIMIT} "
        f"THEN format_string({string(f'%0{width}d')}, CAST({n} AS BIGINT)) END"
    )


def clean_cell(e: str) -> str:
    """Remove ``_x000D_`` escapes, then strip surrounding whitespace."""
    return f"regexp_replace(replace({e}, '_x000D_', ''), {string(f'^{_WS}+|{_WS}+$')}, '')"


def strip(e: str) -> str:
    """Strip surrounding whitespace (spaces, tabs, carriage returns, newlines)."""
    return f"regexp_replace({e}, {string(r'^\s+|\s+$')}, '')"
