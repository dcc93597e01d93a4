"""Sites that keep mapping workbooks of their own: do they agree, and what do their
own rules make of their visits?"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formshift.functions.values import ident
from formshift.operators.rules import class_rank
from formshift.profile import MISSING_TOKENS, REPEATING_GROUPS
from formshift.session import storage_root


def workbook_site(path: Column) -> tuple[Column, Column]:
    """A workbook's site (its folder, empty if it has none) and its file name."""
    name = F.substring_index(path, "/", -1)
    return F.when(path.contains("/"), F.substring(path, F.lit(1), F.length(path) - F.length(name) - 1)).otherwise(""), name


def mapping_agreement(rows: DataFrame) -> DataFrame:
    """Do all sites translate the same answer alike?

    ``rows`` are cleaned mapping rows whose ``file`` is ``<site>/<workbook>``. A mapping
    is a distinct workbook name, source, target, kind and source value; names count in
    any case, and empty cells are null and equal each other. One row per mapping and
    target value that a site gives it, with the sites that give it
    (``answer_sites``), the sites that have the mapping at all (``sites``) and whether
    there is but one target value (``agreed``).

    A site's answers to a mapping are gathered first and then counted per answer, so
    the window over a mapping holds its different answers, not its sites.
    """
    def text(name: str) -> Column:
        return F.nullif(F.col(name), F.lit(""))

    site, form_file = workbook_site(F.col("file"))
    mapping = ["form_file", "source", "target", "kind", "source_value"]
    answers = rows.select(
        site.alias("site"), form_file.alias("form_file"), F.upper(text("source_element")).alias("source"),
        F.upper(text("target_element")).alias("target"), text("mapping_type").alias("kind"),
        text("source_value").alias("source_value"), F.struct(text("target_value").alias("target_value")).alias("answer"))
    per_site = answers.groupBy(*mapping, "site").agg(F.collect_set("answer").alias("answers"))
    # The first answer of each site stands for the site.
    per_answer = (
        per_site.select(*mapping, F.posexplode("answers").alias("place", "answer"))
        .groupBy(*mapping, "answer").agg(F.count("*").alias("answer_sites"), F.count_if(F.col("place") == 0).alias("firsts")))
    whole = Window.partitionBy(*mapping)
    return per_answer.select(
        *mapping, "answer.target_value", "answer_sites", F.sum("firsts").over(whole).alias("sites"),
        (F.count("*").over(whole) == 1).alias("agreed"))


def _site_codes(rules: DataFrame, columns: Iterable[str]) -> DataFrame:
    """The code that each site's rules give each answer in ``columns`` or in a
    repeating slot: ``(site, source, target, value, code)``, names in lower case."""
    rule = ["site", "workbook_id", "rule_class", "rule_pos", F.lower("source").alias("source"), F.lower("target").alias("target")]
    value = F.col("source_value").try_cast("double")
    readable = F.lower("source").isin(*columns) | F.col("source").contains("###")
    given = (
        rules.where(readable & F.col("kind").startswith("Response LEVELS") & (F.abs(value) < float("inf")))
        .groupBy(*rule, value.alias("value")).agg(F.max(F.struct("entry_pos", "target_value")).alias("last"))
        .withColumn("code", F.col("last.target_value"))
        .where(F.col("code").isNotNull() & ~F.col("code").isin(*MISSING_TOKENS)))
    order = F.struct("workbook_id", class_rank(F.col("rule_class")).alias("rank"), "rule_pos", "code")
    return (
        given.groupBy("site", "source", "target", "value").agg(F.min(order).alias("first"))
        .select("site", "source", "target", "value", "first.code"))


def migrate_by_site(records: DataFrame, rules: DataFrame, keep: tuple[str, ...] = (), groups=REPEATING_GROUPS) -> DataFrame:
    """Translate each record's answers by the rules of its own ``site``.

    ``rules`` is a rule table with ``site`` and ``workbook_id``. Returns ``site``, the
    columns in ``keep`` and one column ``<target>__<source>`` for each pair of names
    that any site's rules translate by code map; ``sib###pdx`` stands for the columns
    of all slots. Source values compare as numbers. Within a rule the last fitting pair
    counts; of several rules for the same two names, the first that gives a value, by
    workbook, class and position. Records of a site without a fitting rule keep nulls.

    A site's code maps become one row. Those of the sites that have records go to every
    task, so records are neither shuffled nor sorted; only the distinct pairs of names,
    which are the result's columns, reach the driver. The maps leave out rules for columns
    that the records don't have. Write the result under
    :func:`formshift.session.compiled_methods`, since it is a wide projection.
    """
    columns = {f.name.lower(): f.name for f in records.schema if isinstance(f.dataType, (T.NumericType, T.StringType))}
    storage_root(records.sparkSession)
    # Written once: the pairs of names and the maps both come from it.
    codes = _site_codes(rules, columns).checkpoint()
    pairs = sorted(tuple(r) for r in codes.select("source", "target").distinct().collect())
    places = records.sparkSession.createDataFrame([(*p, i) for i, p in enumerate(pairs)], "source string, target string, place int")
    maps = (
        codes.join(records.select("site").distinct(), "site", "left_semi").join(places, ["source", "target"])
        .groupBy("site", "place").agg(F.map_from_entries(F.collect_list(F.struct("value", "code"))).alias("codes"))
        .groupBy("site").agg(F.map_from_entries(F.collect_list(F.struct("place", "codes"))).alias("by_place"))
        .select("site", F.transform(F.sequence(F.lit(0), F.lit(max(len(pairs) - 1, 0))), lambda i: F.try_element_at("by_place", i)).alias("__codes")))

    def translated(place: int, source: str, target: str) -> list[Column]:
        slots = next((n for g, n in groups.items() if source.startswith(g)), 0) if "###" in source else 0
        names = [tuple(x.replace("###", str(i)) for x in (source, target)) for i in range(1, slots + 1)] or [(source, target)]
        return [
            F.try_element_at(F.get("__codes", F.lit(place)), F.col(ident(columns[s])).try_cast("double")).alias(f"{t}__{s}")
            for s, t in names if s in columns]

    return records.join(F.broadcast(maps), "site", "left").select(
        "site", *keep, *(c for i, pair in enumerate(pairs) for c in translated(i, *pair)))
