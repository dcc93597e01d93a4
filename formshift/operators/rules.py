"""Operators over the flat rule table and over mapping sheets."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formshift.functions.values import clean_cell, ident, string
from formshift.profile import Profile
from formshift.sources.rules import CLASS_LISTS, CLASS_RANK

RULE_KEY = ("file", "rule_class", "rule_pos")

_STRUCTURED_SPECIAL = ("Structured", "Merging", "Merging; Calculated field")


def class_rank(c: Column) -> Column:
    out = None
    for name, rank in CLASS_RANK.items():
        out = F.when(c == name, F.lit(rank)) if out is None else out.when(c == name, F.lit(rank))
    return out


def _alias_map(aliases: dict) -> Column:
    return F.create_map(*[x for k in sorted(aliases) for x in (F.lit(k), F.lit(aliases[k]))])


def resolve_aliases(rule_table: DataFrame, aliases: dict) -> DataFrame:
    """One row per rule: names lower-cased, and a source that is wholly a
    per-form header name replaced by the physical record column."""
    rules = rule_table.select(*RULE_KEY, "source", "target").dropDuplicates(list(RULE_KEY))
    lower_src = F.lower("source")
    hit = F.try_element_at(_alias_map(aliases), lower_src) if aliases else F.lit(None).cast("string")
    return rules.select(
        *RULE_KEY,
        F.coalesce(hit, lower_src).alias("source"),
        F.lower("target").alias("target"),
        hit.isNotNull().alias("aliased"),
    )


def tag_entries(rule_table: DataFrame) -> DataFrame:
    """One row per entry: ``level``, ``conformity``, ``structured`` or ``inert``."""
    kind = F.col("kind")
    tag = (
        F.when(kind.startswith("Response LEVELS"), "level")
        .when(kind == "Conformity", "conformity")
        .when((kind == "Structured mapping") & (F.col("rule_class") != "direct"), "structured")
        .otherwise("inert")
    )
    return (
        rule_table.where(F.col("entry_pos").isNotNull())
        .select(*RULE_KEY, "entry_pos", "kind")
        .dropDuplicates([*RULE_KEY, "entry_pos"])
        .withColumn("tag", tag)
    )


def level_maps(rule_table: DataFrame) -> DataFrame:
    """Each rule's level pairs merged into one ordered map with distinct keys.

    A repeated key takes its last value and keeps its first position; a null
    key is a key of its own.
    """
    pos = F.struct("entry_pos", "pair_pos")
    merged = (
        rule_table.where(F.col("kind").startswith("Response LEVELS"))
        .groupBy(*RULE_KEY, "source_value")
        .agg(F.max_by("target_value", pos).alias("target_value"), F.min(pos).alias("first"))
    )
    w = Window.partitionBy(*RULE_KEY).orderBy("first")
    return merged.select(
        *RULE_KEY,
        F.row_number().over(w).cast("long").alias("key_pos"),
        "source_value",
        "target_value",
    )


def normalized_conformity_source(c: Column) -> Column:
    """Source conformity text as compared: before the first ``|``, trimmed; else,
    if it mentions ``Any``, without trailing dots."""
    head = F.regexp_replace(F.substring_index(c, "|", 1), r"^\s+|\s+$", "")
    return F.when(c.contains("|"), head).when(c.contains("Any"), F.regexp_replace(c, r"\.+$", "")).otherwise(c)


def domains_match(rule_table: DataFrame) -> DataFrame:
    """Per rule with a conformity entry: do source and target texts describe
    the same set of values? Nulls drop out."""
    return conformity_domains_match(rule_table).select(*RULE_KEY, "matches")


def conformity_domains_match(rule_table: DataFrame) -> DataFrame:
    conf = rule_table.where(F.col("kind") == "Conformity")
    return conf.groupBy(*RULE_KEY).agg(
        (
            F.array_sort(F.collect_set(normalized_conformity_source(F.col("source_value"))))
            == F.array_sort(F.collect_set("target_value"))
        ).alias("matches")
    )


def order_rules(rule_table: DataFrame) -> DataFrame:
    """Rank all rules by file name, class order, then position in the class list.

    Positions are dense within (file, class), so a rule's precedence is the
    number of rules in earlier (file, class) lists plus its position. Only the
    per-list counts, one row per (file, class), are ranked in one place.
    """
    rules = rule_table.select(*RULE_KEY, "source", "target").dropDuplicates(list(RULE_KEY))
    counts = rules.groupBy("file", "rule_class").agg(F.max("rule_pos").alias("n"))
    w = Window.orderBy("file", class_rank(F.col("rule_class"))).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("file", "rule_class", F.coalesce(F.sum("n").over(w), F.lit(0)).alias("offset"))
    return rules.join(offsets, ["file", "rule_class"]).select(
        *RULE_KEY, "source", "target", (F.col("offset") + F.col("rule_pos")).cast("long").alias("precedence")
    )


def _pairs(df: DataFrame, cond: Column, cols) -> Column:
    """Sorted list of value structs of the pairs that satisfy ``cond``."""
    return F.transform(
        F.array_sort(F.collect_list(F.when(cond, F.struct(F.struct("entry_pos", "pair_pos").alias("pos"), *cols)))),
        lambda x: x.dropFields("pos"),
    )


def rule_summaries(rule_table: DataFrame, profile: Profile) -> DataFrame:
    """One row per rule with what the compiler needs: resolved names, the merged
    level map, conformity pairs, structured pairs and whether the conformity
    domains match (null without conformity entries).

    One aggregate per rule gathers its pairs in entry and pair order; the level
    map is then merged inside the row: keys in order of first appearance, each
    with the value of its last pair (a null key is a key of its own), as
    :func:`level_maps` gives. A rule holds a sheet's worth of pairs at most.
    """
    kind = F.col("kind")
    is_conf = kind == "Conformity"
    is_level = kind.startswith("Response LEVELS")
    structured = (kind == "Structured mapping") & (F.col("rule_class") != "direct")
    pos = F.struct("entry_pos", "pair_pos")
    agg = rule_table.groupBy(*RULE_KEY).agg(
        F.min("source").alias("__source"),
        F.min("target").alias("__target"),
        _pairs(rule_table, is_conf, ["source_value", "target_value", "note"]).alias("conformity"),
        _pairs(rule_table, structured, ["source_value", "target_value"]).alias("structured"),
        F.array_sort(F.collect_list(F.when(is_level, F.struct(pos.alias("pos"), "source_value", "target_value")))).alias(
            "__levels"
        ),
        F.bool_or(is_conf).alias("__has_conformity"),
        F.array_sort(F.collect_set(F.when(is_conf, normalized_conformity_source(F.col("source_value"))))).alias(
            "__source_domain"
        ),
        F.array_sort(F.collect_set(F.when(is_conf, F.col("target_value")))).alias("__target_domain"),
    )
    keys = F.array_distinct(F.transform("__levels", lambda x: x["source_value"]))
    levels = F.transform(
        keys,
        lambda k: F.struct(
            k.alias("source_value"),
            F.element_at(F.filter("__levels", lambda x: x["source_value"].eqNullSafe(k)), -1)["target_value"].alias(
                "target_value"
            ),
        ),
    )
    lower_src = F.lower("__source")
    hit = F.try_element_at(_alias_map(profile.aliases), lower_src) if profile.aliases else F.lit(None).cast("string")
    return agg.select(
        *RULE_KEY,
        F.coalesce(hit, lower_src).alias("source"),
        F.lower("__target").alias("target"),
        hit.isNotNull().alias("aliased"),
        "conformity",
        "structured",
        F.when(F.size("__levels") > 0, levels).alias("levels"),
        F.when(F.col("__has_conformity"), F.col("__source_domain") == F.col("__target_domain")).alias("matches"),
    )


# ---------------------------------------------------------------- mapping sheets


def clean_text(df: DataFrame) -> DataFrame:
    """Remove ``_x000D_`` and surrounding whitespace from every text value, at any depth."""
    return df.selectExpr(*[f"{_clean(ident(f.name), f.dataType)} AS {ident(f.name)}" for f in df.schema.fields])


def _clean(e: str, dtype: T.DataType, depth: int = 0) -> str:
    if isinstance(dtype, T.StringType):
        return clean_cell(e)
    if isinstance(dtype, T.ArrayType):
        x = f"x{depth}"
        return f"transform({e}, {x} -> {_clean(x, dtype.elementType, depth + 1)})"
    if isinstance(dtype, T.StructType):
        fields = ", ".join(f"{string(f.name)}, {_clean(f'{e}.{ident(f.name)}', f.dataType, depth)}" for f in dtype.fields)
        return f"CASE WHEN {e} IS NULL THEN NULL ELSE named_struct({fields}) END"
    return e


def normalize_rule_values(rows: DataFrame) -> DataFrame:
    """Before nesting: missing notes and flags become ``NA``; a ``<BLANK>``
    target value becomes the empty text."""
    return (
        rows.withColumn("notes", F.coalesce("notes", F.lit("NA")))
        .withColumn("reversible", F.coalesce("reversible", F.lit("NA")))
        .withColumn("target_value", F.when(F.col("target_value") == "<BLANK>", F.lit("")).otherwise(F.col("target_value")))
    )


def _classify(agg_rows) -> Column:
    """Class of a target from aggregates over its mapping rows."""
    return (
        F.when(agg_rows["all_x"] & agg_rows["all_same_type"], "direct")
        .when(agg_rows["any_structured"], "structured")
        .when(agg_rows["any_calculated"], "conditional")
        .when(agg_rows["all_plain"] & agg_rows["any_change"], "conditional")
        .when(agg_rows["all_plain"] & agg_rows["first_same"], "direct")
        .when(agg_rows["all_plain"], "conditional")
        .otherwise("high")
    )


def classify_targets(rows: DataFrame) -> DataFrame:
    """Give each (file, target) one of four classes from its rows' change flags.

    1 direct if every source and target name ends in ``X`` and every data-type
    change is ``No``; 2 structured if any special mapping is Structured or a
    merge; 3 conditional if any is a calculated field; 4 if none has a special
    mapping: conditional if any change flag is ``Yes``, else direct if the first
    row maps a name to itself, else conditional; 5 otherwise high.
    """
    special = F.col("special_mapping")

    def flag(c):
        return F.coalesce(c, F.lit(False))

    def yes(name):
        return flag(F.col(name) == "Yes")
    agg = (
        rows.where(F.col("target_element").isNotNull())
        .groupBy("file", "target_element")
        .agg(
            F.bool_and(
                flag(F.col("source_element").endswith("X") & F.col("target_element").endswith("X"))
            ).alias("all_x"),
            F.bool_and(flag(F.col("data_type_change") == "No")).alias("all_same_type"),
            F.bool_or(flag(special.isin(*_STRUCTURED_SPECIAL))).alias("any_structured"),
            F.bool_or(flag(special == "Calculated field")).alias("any_calculated"),
            F.bool_and(special.isNull()).alias("all_plain"),
            F.bool_or(yes("conformity_change") | yes("data_type_change") | yes("change_in_form")).alias("any_change"),
            F.min_by(flag(F.col("source_element") == F.col("target_element")), "row_pos").alias("first_same"),
        )
    )
    return agg.select("file", "target_element", _classify(agg).alias("class"))


def attach_class(rows: DataFrame) -> DataFrame:
    """Every mapping row with its target's class (null where the target is null)."""
    classes = classify_targets(rows)
    return rows.join(classes, ["file", "target_element"], "left").select(*rows.columns, "class")


def attach_dictionary(rows: DataFrame, variables: DataFrame) -> DataFrame:
    """Inner join of mapping rows to the same workbook's target variables on
    the exact, untrimmed name; rows with an unknown target vanish."""
    v = variables.select(
        F.col("file").alias("__file"),
        F.col("variable").alias("__variable"),
        "form",
        "field_label",
        "response_levels",
        "response_labels",
    )
    joined = rows.join(v, (rows["file"] == v["__file"]) & (rows["target_element"] == v["__variable"]), "inner")
    return joined.select(*[rows[c] for c in rows.columns], "form", "field_label", "response_levels", "response_labels")


def nest_rules(rows: DataFrame, built_at: Column | None = None, name_suffix: str = "_mappings.json") -> DataFrame:
    """Classified mapping rows -> one rule document per workbook.

    Rows equal in ``file`` and ``row_pos`` are copies of one sheet row and count
    once. Rows group into rules by (source, target); null names drop out. A rule's
    entries keep sheet order, one entry per row; each class list is sorted by
    (source, target). The document's ``file`` is the workbook stem plus
    ``name_suffix``.
    """
    pair = F.struct(
        F.col("source_value").alias("source_value"),
        F.col("target_value").alias("target_value"),
        F.col("reversible").alias("reversible"),
        F.col("notes").alias("note"),
    )
    entry = F.struct(F.col("mapping_type").alias("mapping_type"), F.array(pair).alias("mappings"))
    rules = (
        rows.dropDuplicates(["file", "row_pos"])
        .where(F.col("source_element").isNotNull() & F.col("target_element").isNotNull())
        .groupBy("file", "class", "source_element", "target_element")
        .agg(F.array_sort(F.collect_list(F.struct("row_pos", entry.alias("entry")))).alias("entries"))
        .select(
            "file",
            "class",
            F.struct(
                F.col("source_element").alias("source_variable"),
                F.col("target_element").alias("target_variable"),
                F.transform("entries", lambda e: e["entry"]).alias("entries"),
            ).alias("rule"),
        )
    )
    lists = [
        F.array_sort(F.collect_list(F.when(F.col("class") == name, F.col("rule")))).alias(col)
        for name, col in CLASS_LISTS
    ]
    stem = F.regexp_replace(F.col("file"), r"\.[^.]*$", "")
    docs = rules.groupBy("file").agg(*lists)
    return docs.select(
        F.concat(stem, F.lit(name_suffix)).alias("file"),
        (built_at if built_at is not None else F.current_timestamp()).alias("built_at"),
        *[col for _, col in CLASS_LISTS],
    )


def build_rule_documents(mappings: DataFrame, variables: DataFrame, built_at: Column | None = None) -> DataFrame:
    """Mapping sheets and target-variable sheets -> rule documents, one per workbook.

    Joins rows to their target variables, classifies each target, normalises
    values, nests, and cleans every text last (so joins and tests see raw text).
    """
    joined = attach_dictionary(mappings, variables)
    classified = attach_class(joined)
    docs = nest_rules(normalize_rule_values(classified), built_at)
    return clean_text(docs)


def decision_status(decisions: DataFrame, mappings: DataFrame) -> DataFrame:
    """Add ``status`` to ``decisions``: how each row stands among the same file's
    ``mappings``, both laid out as mapping rows.

    Rows belong together if they agree in source and target name (in any case),
    mapping type and source value; nulls agree. ``open`` has no such row,
    ``adopted`` has one with the same target value, ``changed`` has others only.
    """
    def keys(rows: DataFrame) -> list[Column]:
        return [rows["file"], F.lower(rows["source_element"]), F.lower(rows["target_element"]),
                rows["mapping_type"], rows["source_value"]]

    names = ["__file", "__source", "__target", "__kind", "__value"]
    taken = mappings.groupBy(*(k.alias(n) for k, n in zip(keys(mappings), names))).agg(
        F.collect_set(F.struct("target_value")).alias("__taken"))
    same = reduce(and_, (k.eqNullSafe(taken[n]) for k, n in zip(keys(decisions), names)))
    adopted = F.exists("__taken", lambda t: t["target_value"].eqNullSafe(F.col("target_value")))
    status = F.when(F.col("__taken").isNull(), "open").when(adopted, "adopted").otherwise("changed")
    return decisions.join(taken, same, "left").select(*(decisions[c] for c in decisions.columns), status.alias("status"))


def rule_drift(stored: DataFrame, built: DataFrame) -> DataFrame:
    """Compare two rule tables rule by rule: the stored (possibly hand-edited)
    rules and the rules a fresh build produces.

    Rules are keyed by (file, source, target). Each side's value pairs are
    gathered per rule in entry and pair order and compared without their positions,
    so it doesn't matter how pairs are spread over entries (kind, both values, reversible
    flag, note). One row per rule on either side with both classes, both pair
    counts and a ``status``: ``stored_only``, ``built_only``,
    ``class_changed``, ``pairs_changed`` or ``Same``. A rule holds a sheet's
    worth of pairs at most, so gathering them per rule stays small.
    """
    key = ["file", "source", "target"]
    pair = F.struct("entry_pos", "pair_pos", "kind", "source_value", "target_value", "reversible", "note")

    def summary(t: DataFrame, side: str) -> DataFrame:
        return t.where(F.col("source").isNotNull() & F.col("target").isNotNull()).groupBy(*key).agg(
            F.min("rule_class").alias(f"{side}_class"),
            F.transform(
                F.array_sort(F.collect_list(F.when(F.col("pair_pos").isNotNull(), pair))),
                lambda p: p.dropFields("entry_pos", "pair_pos"),
            ).alias(f"{side}_pairs"),
        )

    joined = summary(stored, "stored").join(summary(built, "built"), key, "full_outer")
    status = (
        F.when(F.col("built_class").isNull(), "stored_only")
        .when(F.col("stored_class").isNull(), "built_only")
        .when(F.col("stored_class") != F.col("built_class"), "class_changed")
        .when(~F.col("stored_pairs").eqNullSafe(F.col("built_pairs")), "pairs_changed")
        .otherwise("Same")
    )

    def pair_count(side: str) -> Column:
        n = F.when(F.col(f"{side}_class").isNotNull(), F.size(f"{side}_pairs"))
        return n.cast("long").alias(f"{side}_pairs")

    return joined.select(*key, "stored_class", "built_class", pair_count("stored"), pair_count("built"), status.alias("status"))
