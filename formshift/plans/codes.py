"""Answer codes that a rule set doesn't know or a dictionary doesn't offer, and the
way back from target codes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formshift.functions.values import ident
from formshift.operators.dictionary import KEY, PROJECT, latest_release, with_choice_parts
from formshift.operators.rules import RULE_KEY, domains_match, level_maps, resolve_aliases
from formshift.profile import MISSING_TOKENS, REPEATING_GROUPS, Profile

# Dictionary fields whose answers are codes of a choice list.
CODED_FIELDS = ("radio", "dropdown", "checkbox", "yesno")


def is_code(value: Column) -> Column:
    """Is the text an answer code, not a missing value?"""
    return value.isNotNull() & ~value.isin("", *MISSING_TOKENS)


def _covered(keys: Column) -> Column:
    """The numbers among map keys; a key like ``1 | 2`` stands for each of its codes."""
    codes = F.flatten(F.transform(keys, lambda k: F.split(k, r"\|")))
    return F.array_compact(F.transform(codes, lambda c: F.trim(c).try_cast("double")))


def unmapped_codes(records: DataFrame, rule_table: DataFrame, profile: Profile, record_id: str = "record_id") -> DataFrame:
    """Codes in ``records`` that a rule's code map doesn't cover, with the number of
    records that hold them: ``(file, rule_class, rule_pos, source, target, code, records)``.

    Looks at rules with a code map whose source is a numeric column or a repeating
    group (``sib###pdx``), which stands for the columns of all its slots. Rules whose
    domains match copy their values and are left out, as are null, NaN and infinite
    values. Codes that every rule of a source covers are dropped inside the row, so
    only the doubtful ones are shuffled.
    """
    columns = {f.name.lower(): f.name for f in records.schema if isinstance(f.dataType, T.NumericType)}

    def source_columns(source: str) -> list[str]:
        slots = profile.templates.get(source, 0)
        names = [source.replace("###", str(i)) for i in range(1, slots + 1)] if slots else [source]
        return [columns[n] for n in names if n in columns]

    maps = level_maps(rule_table).groupBy(*RULE_KEY).agg(_covered(F.collect_list("source_value")).alias("covered"))
    copies = domains_match(rule_table).where("matches")
    # The rules become the query's expressions, as in a migration.
    rules = [
        r for r in resolve_aliases(rule_table, profile.aliases).join(maps, list(RULE_KEY))
        .join(copies, list(RULE_KEY), "left_anti").drop("aliased").collect()
        if r["source"] and source_columns(r["source"])]
    sources: dict[str, set[float]] = {}
    for r in rules:
        sources[r["source"]] = sources.get(r["source"], set(r["covered"])) & set(r["covered"])

    def doubtful(source: str, known: set[float]) -> Column:
        codes = F.array_distinct(F.array(*(F.col(f"`{c}`").cast("double") for c in source_columns(source))))
        wanted = F.filter(codes, lambda c: (F.abs(c) < float("inf")) & ~(c.isin(*sorted(known)) if known else F.lit(False)))
        return F.transform(wanted, lambda c: F.struct(F.lit(source).alias("source"), c.alias("code")))

    table = records.sparkSession.createDataFrame(
        rules, "file string, rule_class string, rule_pos long, source string, target string, covered array<double>")
    none = F.array().cast("array<struct<source: string, code: double>>")
    found = records.select(record_id, F.inline(F.flatten(F.array(none, *(doubtful(s, k) for s, k in sorted(sources.items()))))))
    counts = found.groupBy("source", "code").agg(F.count_distinct(record_id).alias("records"))
    return (
        counts.join(table, "source").where(~F.array_contains("covered", F.col("code")))
        .select(*RULE_KEY, "source", "target", "code", "records"))


def reverse_level_maps(rule_table: DataFrame) -> DataFrame:
    """Code maps from target values back to source values, from reversible pairs.

    Of a rule's level pairs with the same source value the last counts. Keyword
    tests and missing values have no way back. One row per rule and target value:
    ``(file, rule_class, rule_pos, from_variable, to_variable, from_value, to_value,
    ambiguous)``. Where several source values, or a set like ``1 | 2``, lead to the
    target value, ``ambiguous`` is true and ``to_value`` null.
    """
    pairs = (
        rule_table.where(F.col("kind").startswith("Response LEVELS")).groupBy(*RULE_KEY, "source_value")
        .agg(F.max(F.struct("entry_pos", "pair_pos", "source", "target", "target_value", "reversible")).alias("last"))
        .select(*RULE_KEY, "source_value", "last.*")
        .where((F.col("reversible") == "Yes") & is_code(F.col("source_value")) & is_code(F.col("target_value")))
        .where(~F.col("source_value").contains("grep(")))
    ambiguous = (F.count("*") > 1) | F.bool_or(F.col("source_value").contains("|"))
    return pairs.groupBy(*RULE_KEY, F.col("target_value").alias("from_value")).agg(
        F.first("target").alias("from_variable"), F.first("source").alias("to_variable"),
        F.min("source_value").alias("value"), ambiguous.alias("ambiguous"),
    ).select(*RULE_KEY, "from_variable", "to_variable", "from_value", F.when(~F.col("ambiguous"), F.col("value")).alias("to_value"), "ambiguous")


def translated_codes(records: DataFrame, rule_table: DataFrame, profile: Profile, record_id: str = "record_id") -> DataFrame:
    """The target code that each rule's code map gives each record, in long form:
    ``(record_id, file, rule_class, rule_pos, column, target, code)``.

    Covers rules with a code map on a single numeric column, except those that copy
    their values because their domains match. Keys compare as numbers, and a key like
    ``1 | 2`` fits each of its codes; of several fitting keys the last counts. Missing
    codes give no row. Records meet the keys in one join on column and value; the keys
    are as few as the rules' value pairs.
    """
    columns = {f.name.lower(): f.name for f in records.schema if isinstance(f.dataType, T.NumericType)}
    rules = resolve_aliases(rule_table, profile.aliases).join(domains_match(rule_table).where("matches"), list(RULE_KEY), "left_anti")
    keys = (
        level_maps(rule_table).withColumn("value", F.explode(_covered(F.array("source_value"))))
        .groupBy(*RULE_KEY, "value").agg(F.max(F.struct("key_pos", "target_value")).alias("last"))
        .where(is_code(F.col("last.target_value")) & (F.abs("value") < float("inf")))
        .join(rules, list(RULE_KEY))
        .select(*RULE_KEY, F.col("source").alias("column"), "value", "target", F.col("last.target_value").alias("code")))
    read = [r["column"] for r in keys.select("column").distinct().collect() if r["column"] in columns]
    answers = F.array(*(F.struct(F.lit(c).alias("column"), F.col(ident(columns[c])).cast("double").alias("value")) for c in sorted(read)))
    none = F.array().cast("array<struct<column: string, value: double>>")
    return (
        records.select(record_id, F.inline(answers if read else none)).join(keys, ["column", "value"])
        .select(record_id, *RULE_KEY, "column", "target", "code"))


def restored_codes(codes: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Add to each of ``codes`` (as :func:`translated_codes` gives them) the source
    value it goes back to, as ``value``, and ``status``: ``restored``, ``ambiguous``
    if several source values lead to the code, or ``one_way`` if its rule has no
    reversible pair for it.
    """
    back = reverse_level_maps(rule_table).select(
        *RULE_KEY, F.col("from_value").alias("code"), F.col("to_value").alias("value"), "ambiguous")
    status = F.when(F.col("ambiguous").isNull(), "one_way").when(F.col("ambiguous"), "ambiguous").otherwise("restored")
    return codes.join(back, [*RULE_KEY, "code"], "left").select(*codes.columns, "value", status.alias("status"))


def outdated_codes(rule_table: DataFrame, lines: DataFrame, groups: Mapping[str, int] = REPEATING_GROUPS) -> DataFrame:
    """Codes that rules write although the latest dictionary of a project doesn't offer
    them: ``(project_id, file, rule_class, rule_pos, variable, target_value, levels)``.

    Looks at rules with a code map, except those that copy because their domains match,
    and at the dictionary's fields with a choice list. Names compare in any case; a
    target like ``sib###etpr`` stands for the variables of all slots that ``groups``
    gives ``sib``. Codes compare as text. Variables on several lines of a release are
    left out, since it's unclear which choices hold.
    """
    target = F.lower("target")
    slots = F.coalesce(*(F.when(target.startswith(g), F.lit(n)) for g, n in groups.items()), F.lit(0))
    names = F.when(target.contains("###"), F.transform(
        F.filter(F.sequence(F.lit(0), slots), lambda i: i > 0), lambda i: F.replace(target, F.lit("###"), i.cast("string")),
    )).otherwise(F.array(target))
    written = (
        level_maps(rule_table).where(is_code(F.col("target_value")))
        .groupBy(*RULE_KEY).agg(F.collect_set("target_value").alias("codes"))
        .join(domains_match(rule_table).where("matches"), list(RULE_KEY), "left_anti")
        .join(rule_table.select(*RULE_KEY, "target").distinct(), list(RULE_KEY))
        .select(*RULE_KEY, "codes", F.explode(names).alias("name")))
    # Lines are combined by name before the join, so repeated ones never meet in one task.
    variables = (
        with_choice_parts(latest_release(lines)).groupBy(PROJECT, F.lower(KEY).alias("name"))
        .agg(F.count("*").alias("lines"), F.max(F.struct(KEY, "field_type", "levels")).alias("line"))
        .where(F.col("line.field_type").isin(*CODED_FIELDS) & F.col("line.levels").isNotNull() & (F.col("lines") == 1)))
    offered = F.transform(F.split("line.levels", r"\|"), lambda level: F.regexp_replace(level, r"^\s+|\s+$", ""))
    return variables.join(written, "name").select(
        PROJECT, *RULE_KEY, F.col(f"line.{KEY}").alias("variable"),
        F.explode(F.array_except("codes", offered)).alias("target_value"), "line.levels")
