"""Reviews of a migration: answers it drops, values a new rule set would change,
and values that the target form set refuses."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formshift.operators.rules import resolve_aliases
from formshift.plans.migrate import (
    agreeing_targets, collect_rules, compile_rules, finish, prepare_records, project_targets,
)
from formshift.profile import Profile

# Flags of this many columns travel in one number.
_FLAGS = 62


def named_columns(rule_table: DataFrame, columns: Sequence[str], profile: Profile) -> set[str]:
    """Those of the lower-case ``columns`` that some rule names: in its source, in a
    structured value, in a note that takes a maximum, or as the gate of its target.
    A slot name such as ``sib###pdx`` names the columns of all slots."""
    structured = F.col("kind") == "Structured mapping"
    texts = rule_table.select(F.explode(F.array(
        F.when(structured, F.col("source_value")), F.when(structured, F.col("target_value")),
        F.when(F.col("note").contains("MAX("), F.col("note")),
    )).alias("text"))
    rules = resolve_aliases(rule_table, profile.aliases)
    gates = F.create_map(*(F.lit(x) for pair in profile.gates.items() for x in pair)) if profile.gates else None
    for text in [F.col("source"), *([F.try_element_at(gates, F.col("target"))] if profile.gates else [])]:
        texts = texts.unionByName(rules.select(text.alias("text")))
    words = texts.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}_#]+"), 0)).alias("word"))
    found = {r["word"] for r in words.distinct().collect()}
    for word in list(found):
        found |= {word.replace("###", str(i)) for i in range(1, profile.templates.get(word, 0) + 1)}
    return found & set(columns)


def _has_value(name: str, kind: T.DataType, missing: Sequence[str]) -> Column:
    column = F.col(f"`{name}`")
    if isinstance(kind, T.FloatType | T.DoubleType):
        return F.coalesce(F.abs(column) < float("inf"), F.lit(False))
    if isinstance(kind, T.StringType):
        return F.coalesce(~column.isin("", *missing), F.lit(False))
    return column.isNotNull()


def dropped_columns(
    records: DataFrame, rule_table: DataFrame, profile: Profile, record_id: str = "record_id", ignored: Sequence[str] = (),
) -> DataFrame:
    """Record columns that no rule names, as ``(column, records)``: a migration drops
    their answers. ``records`` counts the distinct record ids with a value there.

    Each row's answers shrink to one bit per column before rows of a record meet.
    """
    left_out = {record_id.lower(), *(c.lower() for c in ignored)}
    fields = [f for f in records.schema if f.name.lower() not in left_out]
    named = named_columns(rule_table, [f.name.lower() for f in fields], profile)
    fields = [f for f in fields if f.name.lower() not in named]
    groups = [fields[i : i + _FLAGS] for i in range(0, len(fields), _FLAGS)]
    flags = [
        F.aggregate(
            F.array(*(F.when(_has_value(f.name, f.dataType, profile.missing_tokens), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
                      for i, f in enumerate(group))),
            F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b),
        ).alias(f"flags_{g}")
        for g, group in enumerate(groups)
    ]
    if not groups:
        return records.sparkSession.createDataFrame([], "column string, records long")
    held = records.select(record_id, *flags).groupBy(record_id).agg(
        *(F.bit_or(f"flags_{g}").alias(f"flags_{g}") for g in range(len(groups)))
    )
    counts = held.agg(*(
        F.count_if(F.col(f"flags_{g}").bitwiseAND(F.lit(1 << i)) != 0).alias(f"n_{g}_{i}")
        for g, group in enumerate(groups) for i in range(len(group))
    ))
    return counts.select(F.inline(F.array(*(
        F.struct(F.lit(f.name.lower()).alias("column"), F.col(f"n_{g}_{i}").alias("records"))
        for g, group in enumerate(groups) for i, f in enumerate(group)
    ))))


def migration_changes(
    records: DataFrame, current: DataFrame, proposed: DataFrame, order: Sequence[str], profile: Profile, record_id: str = "record_id",
) -> DataFrame:
    """Values that change if the rule table ``proposed`` replaces ``current``.

    One row ``(column, current_value, proposed_value, visits, example)`` for each
    target column and pair of different values, with the number of visits they stand
    in and the smallest of their record ids. A column that only one rule table writes
    is null under the other. Both migrations run in one scan of the records, and only
    changed values leave it. Targets that both rule tables compute alike cannot change,
    so they are not computed.
    """
    prepared = prepare_records(records, profile)
    now, then = (compile_rules(collect_rules(table, profile), prepared.schema, profile) for table in (current, proposed))
    alike = agreeing_targets(now, then, profile.cascades)
    # Record columns and targets may share names, so each gets a prefix while the other is in use.
    visit, first = "__visit__", "__current__"
    held = prepared.select("*", *(F.col(f"`{c}`").alias(visit + c) for c in prepared.columns))
    kept = [visit + c for c in prepared.columns]
    before = finish(project_targets(held, now, kept), order, profile, kept)
    old = [c for c in before.columns[len(kept):] if c not in alike]
    again = before.select(
        F.col(visit + record_id.lower()).alias("__id"), *(F.col(f"`{c}`").alias(first + c) for c in old),
        *(F.col(f"`{visit}{c}`").alias(c) for c in prepared.columns),
    )
    kept = ["__id", *(first + c for c in old)]
    after = finish(project_targets(again, then, kept), order, profile, kept)
    new = [c for c in after.columns[len(kept):] if c not in alike]

    def change(name: str) -> Column:
        a = (F.col(f"`{first}{name}`") if name in old else F.lit(None)).cast("string")
        b = (F.col(f"`{name}`") if name in new else F.lit(None)).cast("string")
        values = F.struct(F.lit(name).alias("column"), a.alias("current_value"), b.alias("proposed_value"))
        return F.when(~a.eqNullSafe(b), values)

    nothing = F.lit(None).cast("struct<column:string,current_value:string,proposed_value:string>")
    changed = F.array_compact(F.array(nothing, *(change(c) for c in dict.fromkeys([*old, *new]))))
    return after.select("__id", F.inline(changed)).groupBy("column", "current_value", "proposed_value").agg(
        F.count("*").alias("visits"), F.min("__id").alias("example")
    )


def response_codes(variables: DataFrame) -> dict[str, tuple[str, ...]]:
    """The codes that each variable of the target sheets offers, by lower-case name.
    Free fields and calculations offer none and are left out."""
    found: dict[str, set[str]] = {}
    rows = variables.where("variable IS NOT NULL AND response_levels IS NOT NULL").select("variable", "response_levels")
    for row in rows.distinct().collect():
        codes = [c.strip() for c in row["response_levels"].split("|")]
        if all(re.fullmatch(r"[\w.+-]+", c) for c in codes):
            found.setdefault(row["variable"].strip().lower(), set()).update(codes)
    return {name: tuple(sorted(codes)) for name, codes in found.items()}


def _plain_code(code: Column) -> Column:
    """A code without leading zeros and empty decimals, as codes are compared by number."""
    return F.regexp_replace(F.regexp_replace(F.trim(code), r"^(-?)0+(?=\d)", "$1"), r"^(-?\d+)\.0+$", "$1")


def refused_answers(migrated: DataFrame, codes: Mapping[str, Sequence[str]]) -> DataFrame:
    """``migrated`` with ``refused``, an array of ``(column, value, offered)``: the
    visit's answers that the target form set doesn't offer. Codes are compared as
    numbers where they are numbers, so ``001`` is ``1``. Missing answers and columns
    without a list of codes are not refused."""
    kind = "struct<column:string,value:string,offered:string>"
    checks = [F.lit(None).cast(kind)]
    for name in (c for c in migrated.columns if c in codes):
        value, offered = F.col(f"`{name}`").cast("string"), F.lit(" | ".join(codes[name]))
        plain = sorted({str(int(c)) if re.fullmatch(r"-?\d+", c) else c for c in codes[name]})
        wrong = (F.trim(value) != "") & ~_plain_code(value).isin(*plain)
        checks.append(F.when(wrong, F.struct(F.lit(name).alias("column"), value.alias("value"), offered.alias("offered"))))
    return migrated.withColumn("refused", F.array_compact(F.array(*checks)))
