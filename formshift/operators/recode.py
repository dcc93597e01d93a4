"""Rule-driven target expressions (Spark SQL expression text).

Each builder returns the text of a string-valued expression. ``prev`` is the
target's value after earlier rules (``None`` when no earlier rule wrote it).
There are three write modes:

* fill writes only where ``prev`` is null: ``coalesce(prev, new)``;
* overwrite writes wherever its condition holds, the last match winning;
* replace ignores ``prev``.

Every builder mentions ``prev`` at most once, so chaining many rules on one
target grows the expression linearly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import types as T

from formshift.functions.rule_syntax import form_of, search_terms
from formshift.functions.values import (
    NULL_TEXT,
    ident,
    is_floating,
    is_numeric_type,
    key_matches,
    number,
    number_text,
    string,
    value_text,
)
from formshift.profile import MISSING_TOKENS


@dataclass(frozen=True)
class Source:
    """A record value feeding a rule: its expression text and its type."""

    sql: str
    dtype: T.DataType
    name: str = ""

    @classmethod
    def of(cls, name: str, dtype: T.DataType) -> "Source":
        return cls(ident(name), dtype, name)

    def text(self) -> str:
        return value_text(self.sql, self.dtype)

    def matches(self, key) -> str:
        return key_matches(self.sql, self.dtype, key)


def _value(v, tokens=MISSING_TOKENS) -> str:
    """A rule output as a literal; missing-value texts are null."""
    if v is None or v in tokens:
        return NULL_TEXT
    return string(v)


def _fill(prev, new):
    return new if prev is None else f"coalesce({prev}, {new})"


def _else(prev):
    return NULL_TEXT if prev is None else prev


def _case(branches, otherwise: str) -> str:
    """First matching branch wins."""
    if not branches:
        return otherwise
    whens = " ".join(f"WHEN {c} THEN {v}" for c, v in branches)
    return f"CASE {whens} ELSE {otherwise} END"


def _case_last_wins(branches, otherwise: str) -> str:
    """Later (condition, output) pairs win: list them first."""
    return _case([(c, _value(v)) for c, v in reversed(branches)], otherwise)


# ---------------------------------------------------------------- copies


def copy_column(src: Source, prev: str | None = None) -> str:
    """Copy a source as text. Fill."""
    return _fill(prev, src.text())


def coalesce_sources(primary: Source, secondary: Source) -> Source:
    """The primary value, or the secondary where the primary is missing."""
    a, b = primary, secondary
    if is_floating(a.dtype):
        a = Source(f"CASE WHEN isnan({a.sql}) THEN NULL ELSE {a.sql} END", a.dtype, a.name)
    if type(a.dtype) is type(b.dtype):
        return Source(f"coalesce({a.sql}, {b.sql})", a.dtype, a.name)
    if is_numeric_type(a.dtype) and is_numeric_type(b.dtype):
        return Source(f"coalesce(CAST({a.sql} AS DOUBLE), CAST({b.sql} AS DOUBLE))", T.DoubleType(), a.name)
    return Source(f"coalesce({a.text()}, {b.text()})", T.StringType(), a.name)


def guarded_fallback(primary: Source, secondary: Source, exclude=()) -> Source:
    """Like :func:`coalesce_sources`, but never takes an excluded fallback value."""
    if not exclude:
        return coalesce_sources(primary, secondary)
    blocked = " OR ".join(secondary.matches(str(v)) for v in exclude)
    guarded = Source(f"CASE WHEN {blocked} THEN NULL ELSE {secondary.sql} END", secondary.dtype, secondary.name)
    return coalesce_sources(primary, guarded)


def override_by_origin(cur: str, primary: Source, secondary: Source, always: dict, from_fallback: dict) -> str:
    """Recode ``always`` codes everywhere and ``from_fallback`` codes only where
    the primary was missing and the secondary supplied the value."""
    branches = [(f"{primary.sql} IS NULL AND {secondary.matches(k)}", _value(v)) for k, v in from_fallback.items()]
    branches += [(f"{cur} = {string(k)}", _value(v)) for k, v in always.items()]
    return _case(branches, cur)


# ---------------------------------------------------------------- level maps


def is_set_key(key) -> bool:
    return key is not None and "|" in key


def is_keyword_key(key) -> bool:
    return key is not None and "grep(" in key


def recode_fill(src: Source, levels, prev: str | None = None) -> str:
    """Exact code map; set and keyword keys are skipped, unmapped codes write
    nothing. Fill. ``levels`` is an ordered list of (key, value)."""
    branches = [(src.matches(k), _value(v)) for k, v in levels if not (is_set_key(k) or is_keyword_key(k))]
    if not branches:
        return _else(prev)
    return _fill(prev, _case(branches, NULL_TEXT))


def _level_branches(src: Source, levels, skip_sets: bool):
    """(condition, value) per exact or set key, in key order."""
    out = []
    for k, v in levels:
        if is_keyword_key(k):
            continue
        if is_set_key(k):
            if not skip_sets:
                out.append(("(" + " OR ".join(src.matches(p) for p in k.split(" | ")) + ")", v))
        else:
            out.append((src.matches(k), v))
    return out


def _keyword_branches(src: Source, levels):
    out = []
    text = f"lower({src.text()})"
    for k, v in levels:
        if not is_keyword_key(k):
            continue
        terms = search_terms(k)
        if terms:
            out.append(("(" + " OR ".join(f"contains({text}, {string(t)})" for t in terms) + ")", v))
    return out


def recode_overwrite(src: Source, levels, prev: str | None = None) -> str:
    """Exact code map (a null key matches a missing value). Overwrite."""
    return _case_last_wins(_level_branches(src, [(k, v) for k, v in levels if not is_set_key(k)], True), _else(prev))


def recode_set(src: Source, levels, prev: str | None = None) -> str:
    """Exact and set keys (``1 | 2``) in key order, a later key winning. Overwrite."""
    return _case_last_wins(_level_branches(src, levels, False), _else(prev))


def recode_keywords(src: Source, levels, prev: str | None = None) -> str:
    """Case-insensitive literal substring search; a later keyword key wins. Overwrite."""
    return _case_last_wins(_keyword_branches(src, levels), _else(prev))


def keep_unmapped_else(src: Source, levels, prev: str | None) -> str:
    """Where no key matched: keep ``prev`` if it is one of the map's outputs,
    otherwise take the source value as text."""
    outputs = sorted({v for _, v in levels if v is not None and v not in MISSING_TOKENS})
    fallback = src.text()
    if prev is None or not outputs:
        return fallback
    keep = "map(" + ", ".join(f"{string(o)}, {string(o)}" for o in outputs) + ")"
    return f"coalesce(try_element_at({keep}, {prev}), {fallback})"


def recode_levels(src: Source, levels, prev: str | None = None, sets: bool = True, keywords: bool = True, keep_unmapped: bool = False) -> str:
    """Exact and set keys, then keyword keys on top, optionally keeping
    unmapped values (rows mapped to null stay null). Overwrite."""
    branches = _level_branches(src, levels, not sets)
    if keywords:
        branches = branches + _keyword_branches(src, levels)
    otherwise = keep_unmapped_else(src, levels, prev) if keep_unmapped else _else(prev)
    return _case_last_wins(branches, otherwise)


def keep_unmapped(src: Source, levels, prev: str | None = None) -> str:
    """Translate by the map and pass unmapped source values through."""
    return recode_levels(src, levels, prev, keep_unmapped=True)


# ---------------------------------------------------------------- multi-column


def _null_test(v) -> bool:
    return v in ("NA", "None", "NULL")


def decision_table(sources, rows, prev: str | None = None) -> str:
    """Rows of paired values; ``OR`` rows (``1 | 1``) apply first, then ``AND``
    rows (``0 & NA``) override them. ``NA``, ``None`` or ``NULL`` test for a
    missing value. Single-value keys are ignored. Overwrite."""
    or_rows, and_rows = [], []
    for k, v in rows:
        if k is None:
            continue
        if "|" in k:
            or_rows.append((k.split(" | "), v, " OR "))
        elif "&" in k:
            and_rows.append((k.split(" & "), v, " AND "))
    branches = []
    for values, v, op in or_rows + and_rows:
        tests = [
            (f"({s.sql} IS NULL)" if _null_test(val) else f"coalesce({s.matches(val)}, false)")
            for s, val in zip(sources, values)
        ]
        if tests:
            branches.append(("(" + op.join(tests) + ")", v))
    return _case_last_wins(branches, _else(prev))


def match_columns(sources, values, how: str, value, prev: str | None = None) -> str:
    """Write ``value`` where any (``|``) or all (``&``) columns equal their
    paired values; a missing value never matches. Fill."""
    op = " OR " if how == "|" else " AND "
    tests = [(s.matches(val) if val not in MISSING_TOKENS else "false") for s, val in zip(sources, values)]
    if not tests:
        return _else(prev)
    return _fill(prev, f"CASE WHEN {op.join(tests)} THEN {_value(value)} END")


_IDENT = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def formula_columns(formula: str):
    """Column names a formula mentions, lower-cased."""
    return [n.lower() for n in _IDENT.findall(formula.replace("–", "-"))]


_TOKEN = re.compile(r"\s*(?:(\d+(?:\.\d+)?)|([A-Za-z_][A-Za-z0-9_]*)|([-+*/])|(\()|(\)))")


def formula_sql(formula: str) -> str | None:
    """Column arithmetic from a small formula text: column names, numbers,
    ``+ - * /`` and parentheses only (an en dash means minus). Names are read
    as numbers. Returns ``None`` for anything else, including calls, two
    operands in a row and unbalanced parentheses, so a bad formula skips its
    rule instead of failing the projection."""
    text = formula.replace("–", "-").strip()
    out, pos, depth, want_operand = [], 0, 0, True
    while pos < len(text):
        m = _TOKEN.match(text, pos)
        if not m or m.end() == pos:
            return None
        pos = m.end()
        number, name, op, opening, closing = m.groups()
        if number or name:
            if not want_operand:
                return None
            out.append(number if number else f"try_cast({ident(name.lower())} AS DOUBLE)")
            want_operand = False
        elif opening:
            if not want_operand:
                return None
            out.append("(")
            depth += 1
        elif closing:
            if want_operand or depth == 0:
                return None
            out.append(")")
            depth -= 1
        elif op:
            if want_operand and op != "-":
                return None
            out.append(f" {op} ")
            want_operand = True
    if want_operand or depth != 0 or not out:
        return None
    return "(" + "".join(out) + ")"


def derive_gated(value: str, src: Source, gate: Source, sentinel=(9999, 999), prev: str | None = None) -> str:
    """Event age: ``value`` truncated toward zero as integer text, written where
    the gate is set (non-null, non-zero). A sentinel source value gives the
    sentinel output whatever the gate. Overwrite."""
    src_value, out_value = sentinel
    n = f"try_cast({value} AS BIGINT)"
    gate_on = f"{gate.sql} IS NOT NULL AND CAST({gate.sql} AS DOUBLE) != 0"
    if is_floating(gate.dtype):
        gate_on += f" AND NOT isnan({gate.sql})"
    return (
        f"CASE WHEN CAST({src.sql} AS DOUBLE) = {number(src_value)} THEN {string(str(out_value))} "
        f"WHEN {gate_on} AND {n} IS NOT NULL THEN CAST({n} AS STRING) ELSE {_else(prev)} END"
    )


def concat_date(parts) -> str:
    """``m/d/y`` from three parts, unpadded; null if any part is null. Replace."""
    a, b, c = parts[:3]
    return f"concat({a.text()}, '/', {b.text()}, '/', {c.text()})"


def date_fallback_column(part_name: str, suffix: str = "_form_dt") -> str | None:
    """The form date column named by a date part such as ``visitday__b1``."""
    form = form_of(part_name)
    return form and form + suffix


def row_max(sources) -> str:
    """Row-wise maximum compared as numbers, nulls skipped. Replace."""
    nums = []
    for s in sources:
        x = f"try_cast({s.sql} AS DOUBLE)" if not is_numeric_type(s.dtype) else f"CAST({s.sql} AS DOUBLE)"
        nums.append(f"CASE WHEN isnan({x}) THEN NULL ELSE {x} END")
    m = f"greatest({', '.join(nums)})" if len(nums) > 1 else nums[0]
    return number_text(m, T.DoubleType())


def map_slot(src: Source, levels, strict: bool) -> str:
    """One slot of a repeating group: a copy, or a map that keeps unmapped codes
    unless ``strict``. Replace."""
    if not levels:
        return src.text()
    branches = [(src.matches(k), v) for k, v in levels if not (is_set_key(k) or is_keyword_key(k))]
    return _case_last_wins(branches, NULL_TEXT if strict else src.text())


# ---------------------------------------------------------------- DataFrame forms


def form_date_fallback(df, parts, target: str, suffix: str = "_form_dt", keep=()):
    """Write ``target`` as a date from three part columns; if a part column is
    absent, copy the date column of the form named by that part instead (such
    as ``b1_form_dt`` for ``visitday__b1``). Replace. Rules whose date columns
    are all absent write nothing, so ``df`` then comes back unchanged.

    Returns ``keep`` columns plus the target when written, else ``df``.
    """
    columns = {f.name: f.dataType for f in df.schema.fields}
    missing = [p for p in parts[:3] if p not in columns]
    if not missing:
        expr = concat_date([Source.of(p, columns[p]) for p in parts[:3]])
    else:
        fallback = date_fallback_column(missing[0], suffix)
        if fallback is None or fallback not in columns:
            return df
        expr = copy_column(Source.of(fallback, columns[fallback]))
    return df.selectExpr(*[ident(k) for k in keep], f"{expr} AS {ident(target)}")


def map_repeating(df, source: str, target: str, slots: int, levels=None, strict: bool = False, keep=()):
    """Apply one rule to every slot of a repeating group. ``source`` and
    ``target`` hold ``###`` where the slot number goes (``sib###pdx`` ->
    ``sib###etpr``); slots whose source column is absent are skipped. Without
    ``levels`` each slot is copied; with them, codes are mapped and unmapped
    codes are kept, or become null if ``strict``. Replace.

    Returns ``keep`` columns plus one target column per existing slot, in a
    single projection.
    """
    columns = {f.name: f.dataType for f in df.schema.fields}
    exprs = []
    for i in range(1, slots + 1):
        src = source.replace("###", str(i))
        if src in columns:
            e = map_slot(Source.of(src, columns[src]), levels or (), strict)
            exprs.append(f"{e} AS {ident(target.replace('###', str(i)))}")
    return df.selectExpr(*[ident(k) for k in keep], *exprs)
