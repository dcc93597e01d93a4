"""A dictionary over time: how variables were worded in each release, and how a
site's own edits survive a central update."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formshift.operators.dictionary import COMPARED_FIELDS, KEY, PROJECT, RELEASE, with_choice_parts

_DEFINITION = ("field_label", "levels", "labels")


def repeated_variables(lines: DataFrame) -> DataFrame:
    """Variables that stand on several lines of a release, with the number of ``lines``.
    Which of them counts is unknown, so they are reported instead of followed."""
    return lines.groupBy(PROJECT, RELEASE, KEY).agg(F.count("*").alias("lines")).where("lines > 1")


def definition_history(lines: DataFrame) -> DataFrame:
    """The wordings and answer codes that each variable had, release by release.

    Releases order as text. One row per project, variable and unbroken run of
    releases with the same label, levels and labels, where null equals the empty text;
    ``version`` numbers a variable's runs. ``ending`` tells what came next: ``current``
    runs reach the project's latest release, ``dropped`` ones end before a release
    without the variable, ``changed`` ones before another wording. Variables of a
    project that any release repeats are left out (see :func:`repeated_variables`).

    Lines are first combined per release, so the window over a variable holds one
    small row per release, however often a line is repeated.
    """
    in_project = Window.partitionBy(PROJECT)
    releases = lines.select(PROJECT, RELEASE).distinct().select(
        PROJECT, RELEASE, F.row_number().over(in_project.orderBy(RELEASE)).alias("number"),
        F.count("*").over(in_project).alias("latest"))
    entries = (
        with_choice_parts(lines).groupBy(PROJECT, RELEASE, KEY)
        .agg(F.count("*").alias("lines"), F.max(F.struct(*_DEFINITION)).alias("definition"))
        .join(releases, [PROJECT, RELEASE]))

    variable = Window.partitionBy(PROJECT, KEY)
    in_order = variable.orderBy("number")
    wording = F.array(*(F.coalesce(f"definition.{c}", F.lit("")) for c in _DEFINITION))
    continues = (F.lag("number").over(in_order) == F.col("number") - 1) & (F.lag(wording).over(in_order) == wording)
    runs = (
        entries.withColumns({
            "most": F.max("lines").over(variable), "continues": F.coalesce(continues, F.lit(False)),
            "following": F.lead("number").over(in_order)})
        .where("most = 1")
        .withColumn("version", F.sum(F.when(F.col("continues"), 0).otherwise(1)).over(in_order))
        .groupBy(PROJECT, KEY, "version")
        .agg(F.min(F.struct("number", RELEASE, "definition")).alias("first"),
             F.max(F.struct("number", RELEASE, "following", "latest")).alias("last")))
    ending = (
        F.when(F.col("last.number") == F.col("last.latest"), "current")
        .when(F.col("last.following") == F.col("last.number") + 1, "changed").otherwise("dropped"))
    return runs.select(
        PROJECT, KEY, "version", F.col(f"first.{RELEASE}").alias("first_release"),
        F.col(f"last.{RELEASE}").alias("last_release"), "first.definition.*", ending.alias("ending"))


def merge_update(base: DataFrame, local: DataFrame, update: DataFrame, fields=COMPARED_FIELDS) -> DataFrame:
    """Bring a new central release (``update``) into a site's edited dictionary
    (``local``), where both go back to ``base``.

    A field takes the update's value unless the site edited it; ``conflicts`` counts
    the fields that both changed in different ways, where the site's value stays. A
    variable that one side removed goes if the other side left it as it was; else it
    stays as the other side has it, as one conflict. Variables that one side added stay.
    Null equals the empty text. Variables on several lines of any of the three are
    left out (see :func:`repeated_variables`).

    All three tables go through one aggregate by project and variable.
    """
    row = F.struct(*fields)
    sides = ("base", "local", "update")
    lines = [t.select(PROJECT, KEY, row.alias("line"), F.lit(s).alias("side")) for s, t in zip(sides, (base, local, update))]
    found = reduce(DataFrame.unionAll, lines).groupBy(PROJECT, KEY).agg(
        *(F.max(F.when(F.col("side") == s, F.col("line"))).alias(s) for s in sides),
        *(F.count_if(F.col("side") == s).alias(f"{s}_lines") for s in sides))

    def same(field: str, one: str, other: str) -> Column:
        return F.coalesce(f"{one}.{field}", F.lit("")) == F.coalesce(f"{other}.{field}", F.lit(""))

    def as_before(side: str) -> Column:
        return reduce(and_, (same(f, side, "base") for f in fields))

    old, kept, new = (F.col(s).isNotNull() for s in sides)
    removed = old & ((~kept & ~new) | (~new & as_before("local")) | (~kept & as_before("update")))
    clashes = [~same(f, "local", "base") & ~same(f, "update", "base") & ~same(f, "local", "update") for f in fields]
    conflicts = F.when(kept & new, reduce(Column.__add__, (c.cast("long") for c in clashes))).otherwise(old.cast("long"))

    def value(field: str) -> Column:
        from_update = ~kept | (new & same(field, "local", "base"))
        return F.when(from_update, F.col(f"update.{field}")).otherwise(F.col(f"local.{field}")).alias(field)

    once = reduce(and_, (F.col(f"{s}_lines") <= 1 for s in sides))
    return found.where(once & ~removed).select(PROJECT, KEY, *(value(f) for f in fields), conflicts.alias("conflicts"))
