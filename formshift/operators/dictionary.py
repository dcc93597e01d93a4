"""Comparison of data-dictionary releases.

Lines of many projects' releases live in one table. Each project's latest
release (``new``) is compared with the one before it (``prior``); releases
order as text. All work is keyed by (project, variable), so a project with a
third of all lines still spreads over many tasks; only the tiny table of
distinct releases is ranked per project.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formshift.functions.choices import default_choices as default_choices_col
from formshift.functions.choices import split_choices as split_choices_col
from formshift.functions.compare import CURRENT_INSTANCE, field_differs
from formshift.sources.dictionary import DICTIONARY_COLUMNS

PROJECT = "project_id"
RELEASE = "release"
KEY = "variable_field_name"
COMPARED_FIELDS = DICTIONARY_COLUMNS[1:]


# ---------------------------------------------------------------- releases


def rank_releases(rows: DataFrame, project: str = PROJECT, release: str = RELEASE) -> DataFrame:
    """Distinct releases with ``rank`` 1 for the latest of each project and
    ``releases``, the project's release count."""
    rels = rows.select(project, release).distinct()
    w = Window.partitionBy(project).orderBy(F.col(release).desc())
    return rels.select(
        project,
        release,
        F.row_number().over(w).alias("rank"),
        F.count(F.lit(1)).over(Window.partitionBy(project)).alias("releases"),
    )


def release_pairs(rows: DataFrame, project: str = PROJECT, release: str = RELEASE) -> DataFrame:
    """Lines of each project's latest (``side='new'``) and previous
    (``side='prior'``) release; projects with one release drop out."""
    ranked = rank_releases(rows, project, release).where((F.col("rank") <= 2) & (F.col("releases") >= 2))
    sides = ranked.select(project, release, F.when(F.col("rank") == 1, "new").otherwise("prior").alias("side"))
    return rows.join(sides, [project, release])


def latest_release(rows: DataFrame, project: str = PROJECT, release: str = RELEASE) -> DataFrame:
    """Lines of each project's latest release."""
    latest = rank_releases(rows, project, release).where(F.col("rank") == 1).select(project, release)
    return rows.join(latest, [project, release])


def stack_entries(pairs: DataFrame, columns) -> DataFrame:
    """Both releases of each pair as one table, tagged by side, repeats kept."""
    return pairs.select("side", *columns)


# ---------------------------------------------------------------- positions and filters


def add_position(
    rows: DataFrame,
    partition=(PROJECT, RELEASE),
    order: str = "row_pos",
    name: str = "Index",
    bucket_width: int = 1 << 16,
) -> DataFrame:
    """1-based rank of each line by ``order`` within its release.

    A release is cut into buckets of ``bucket_width`` consecutive ``order``
    values; lines are numbered inside each bucket and shifted by the number of
    lines in earlier buckets, counted from a small per-bucket aggregate. A
    release with a third of all lines is thus numbered by many tasks.
    ``order`` must be a whole number that is unique within a release.
    """
    part = list(partition)
    b = F.floor(F.col(order) / F.lit(bucket_width)).alias("__bucket")
    with_b = rows.withColumn("__bucket", b)
    counts = with_b.groupBy(*part, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*part).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*part, "__bucket", F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__offset"))
    local = F.row_number().over(Window.partitionBy(*part, "__bucket").orderBy(order))
    return (
        with_b.join(offsets, [*part, "__bucket"])
        .withColumn(name, (F.col("__offset") + local).cast("long"))
        .drop("__bucket", "__offset")
    )


def curated_names(name_lines: DataFrame, list_name: str = "curated") -> DataFrame:
    """Distinct names of a list, trimmed, case kept."""
    name = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    return name_lines.where(F.col("list_name") == list_name).select(name.alias(KEY)).distinct()


def filter_curated(rows: DataFrame, names: DataFrame | None, key: str = KEY) -> DataFrame:
    """Keep lines whose key is on the list (exact match). No list, no filter;
    repeated names do not repeat lines."""
    if names is None:
        return rows
    return rows.join(names.withColumnRenamed(names.columns[0], key), key, "left_semi")


def drop_header_variables(rows: DataFrame, key: str = KEY, form: str = "form_name", prefix: str = "form_") -> DataFrame:
    """Drop per-form header copies: names containing ``__`` and their own form
    (the form name without ``prefix``). Case-sensitive."""
    code = F.regexp_replace(F.col(form), f"^{prefix}", "")
    return rows.where(~F.coalesce(F.col(key).contains(F.concat(F.lit("__"), code)), F.lit(False)))


def reconcile_columns(rows: DataFrame, columns, by=(PROJECT, RELEASE)) -> DataFrame:
    """(release, column) pairs where no line of the release has a value in the
    column. The empty text counts as a value. One aggregate pass."""
    counts = rows.groupBy(*by).agg(*[F.count(F.col(c)).alias(c) for c in columns])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("n")) for c in columns]))
    return (
        counts.select(*by, stacked.alias("s"))
        .where(F.col("s.n") == 0)
        .select(*by, F.col("s.column").alias("column"))
    )


def drop_empty_columns(rows: DataFrame, columns) -> DataFrame:
    """Drop columns that hold no value at all; used before comparing releases
    whose files differ in columns."""
    counts = rows.agg(*[F.count(F.col(c)).alias(c) for c in columns]).first()
    return rows.drop(*[c for c in columns if counts[c] == 0])


# ---------------------------------------------------------------- keyed comparison


def _field_array(fields, ignore_text) -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col(f"prior.{f}").alias("prior"),
                F.col(f"new.{f}").alias("new"),
                field_differs(F.col(f"prior.{f}"), F.col(f"new.{f}"), ignore_text).alias("differs"),
            )
            for f in fields
        ]
    )


def keyed_versions(pairs: DataFrame, fields=COMPARED_FIELDS, key: str = KEY, project: str = PROJECT) -> DataFrame:
    """One row per (project, key) of a release pair: line counts per side and,
    for keys on one line per side, both versions of the compared fields."""
    row = F.struct(*[F.col(f) for f in fields])
    return pairs.groupBy(project, key).agg(
        F.count(F.when(F.col("side") == "prior", 1)).alias("n_prior"),
        F.count(F.when(F.col("side") == "new", 1)).alias("n_new"),
        F.max(F.when(F.col("side") == "prior", row)).alias("prior"),
        F.max(F.when(F.col("side") == "new", row)).alias("new"),
    )


def match_keys(pairs: DataFrame, key: str = KEY, project: str = PROJECT) -> DataFrame:
    """Each distinct key of a pair: ``matched``, ``prior_only`` or ``new_only``."""
    k = pairs.groupBy(project, key).agg(
        F.bool_or(F.col("side") == "prior").alias("p"), F.bool_or(F.col("side") == "new").alias("n")
    )
    status = F.when(F.col("p") & F.col("n"), "matched").when(F.col("p"), "prior_only").otherwise("new_only")
    return k.select(project, key, status.alias("status"))


def compared_fields(
    pairs: DataFrame, fields=COMPARED_FIELDS, ignore_text=CURRENT_INSTANCE, key: str = KEY, project: str = PROJECT
) -> DataFrame:
    """Keys on exactly one line of each release, with an array of
    (field, prior, new, differs)."""
    v = keyed_versions(pairs, fields, key, project)
    return v.where((F.col("n_prior") == 1) & (F.col("n_new") == 1)).select(
        project, key, _field_array(fields, ignore_text).alias("fields")
    )


def field_differs_table(pairs: DataFrame, fields=COMPARED_FIELDS, ignore_text=CURRENT_INSTANCE) -> DataFrame:
    """One row per shared key and field, telling whether the field differs."""
    c = compared_fields(pairs, fields, ignore_text)
    return c.select(PROJECT, KEY, F.inline("fields")).select(PROJECT, KEY, "field", "differs")


def diff_status(
    pairs: DataFrame,
    fields=COMPARED_FIELDS,
    ignore_text=CURRENT_INSTANCE,
    ignore_keys=(),
) -> DataFrame:
    """``Ignored`` for listed keys, ``DIFFERENT`` if any field differs, else ``Same``."""
    c = compared_fields(pairs, fields, ignore_text)
    status = F.when(F.exists("fields", lambda x: x["differs"]), "DIFFERENT").otherwise("Same")
    if ignore_keys:
        status = F.when(F.col(KEY).isin(*ignore_keys), "Ignored").otherwise(status)
    return c.select(PROJECT, KEY, status.alias("status"))


def field_differences(pairs: DataFrame, fields=COMPARED_FIELDS, ignore_text=CURRENT_INSTANCE) -> DataFrame:
    """One row per differing field: Variable, Field, PriorDict, NewDict."""
    c = compared_fields(pairs, fields, ignore_text)
    return (
        c.select(PROJECT, KEY, F.inline(F.filter("fields", lambda x: x["differs"])))
        .select(
            PROJECT,
            F.col(KEY).alias("Variable"),
            F.col("field").alias("Field"),
            F.col("prior").alias("PriorDict"),
            F.col("new").alias("NewDict"),
        )
    )


def repeated_keys(pairs: DataFrame, key: str = KEY, project: str = PROJECT) -> DataFrame:
    """Keys on more than one line of either release; they are reported, not compared."""
    v = pairs.groupBy(project, key).agg(
        F.count(F.when(F.col("side") == "prior", 1)).alias("n_prior"),
        F.count(F.when(F.col("side") == "new", 1)).alias("n_new"),
    )
    return v.where((F.col("n_prior") > 1) | (F.col("n_new") > 1))


def key_counts(pairs: DataFrame, key: str = KEY, project: str = PROJECT) -> DataFrame:
    """Lines per side of each (project, key): ``n_prior`` and ``n_new``.

    A plain aggregate, so each task combines its own lines before the shuffle
    and a key on a third of all lines still sends one row per task.
    """
    side = F.col("side")
    return pairs.groupBy(project, key).agg(
        F.count(F.when(side == "prior", 1)).alias("n_prior"),
        F.count(F.when(side == "new", 1)).alias("n_new"),
    )


def keyed_lines(
    pairs: DataFrame,
    fields=COMPARED_FIELDS,
    ignore_text=CURRENT_INSTANCE,
    key: str = KEY,
    project: str = PROJECT,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Each paired line with its key's facts.

    Adds ``n_prior`` and ``n_new`` (the key's lines per side), ``fields`` (an
    array of field, prior, new, differs, for keys on exactly one line of each
    side, else null) and ``status`` (``DIFFERENT`` or ``Same`` for such keys,
    else null). Every section of a comparison projects from this one pass.

    Line counts come from :func:`key_counts` (or ``counts``, when the caller
    has them from a cheaper plan of the same lines) and are joined back (Spark
    broadcasts them when small, or splits a hot key's partition when not). The
    two versions of a compared key meet in a window over (project, key, salt):
    a compared key has exactly two lines and salt 0, while lines of repeated
    keys, which are never compared, are salted by their own hash, so a key on
    many lines spreads over many tasks.
    """
    counts = counts if counts is not None else key_counts(pairs, key, project)
    counted = pairs.join(counts, [project, key])
    single = (F.col("n_prior") == 1) & (F.col("n_new") == 1)
    salt = F.when(single, F.lit(0)).otherwise(F.xxhash64(*[F.col(c) for c in pairs.columns]))
    w = Window.partitionBy(project, key, "__salt")
    row = F.struct(*[F.col(f) for f in fields])
    side = F.col("side")
    versions = counted.withColumn("__salt", salt).select(
        *pairs.columns,
        "n_prior",
        "n_new",
        F.max(F.when(side == "prior", row)).over(w).alias("prior"),
        F.max(F.when(side == "new", row)).over(w).alias("new"),
    )
    with_fields = versions.withColumn("fields", F.when(single, _field_array(fields, ignore_text))).drop("prior", "new")
    status = F.when(single, F.when(F.exists("fields", lambda x: x["differs"]), "DIFFERENT").otherwise("Same"))
    return with_fields.withColumn("status", status)


def unmatched_entries(pairs: DataFrame, columns, key: str = KEY, project: str = PROJECT) -> DataFrame:
    """Whole lines whose key does not occur in the other release of the pair."""
    counted = pairs.join(key_counts(pairs, key, project), [project, key])
    other = F.when(F.col("side") == "prior", F.col("n_new")).otherwise(F.col("n_prior"))
    return counted.where(other == 0).select("side", *columns)


def changed_entries(
    pairs: DataFrame, columns, fields=COMPARED_FIELDS, ignore_text=CURRENT_INSTANCE
) -> DataFrame:
    """Both lines, whole, of every key whose status is ``DIFFERENT``."""
    k = keyed_lines(pairs, fields, ignore_text)
    return k.where(F.col("status") == "DIFFERENT").select("side", *columns)


# ---------------------------------------------------------------- choices


def with_choice_parts(rows: DataFrame, field_type: str = "field_type", choices: str = "choices") -> DataFrame:
    """Add ``levels`` and ``labels`` after giving yes/no fields the standard list."""
    filled = default_choices_col(F.col(field_type), F.col(choices))
    levels, labels = split_choices_col(filled)
    return rows.withColumn("levels", levels).withColumn("labels", labels)


def release_summary(pairs: DataFrame, fields=COMPARED_FIELDS, ignore_text=CURRENT_INSTANCE) -> DataFrame:
    """Per project: the two releases compared and how many variables were
    ``added`` (new only), ``removed`` (prior only), ``changed`` (DIFFERENT),
    ``unchanged`` (Same) and ``repeated`` (on several lines of a release, so
    not compared). Keys are counted once each, from map-side-combined
    aggregates; nothing is gathered per project."""
    v = keyed_versions(pairs, fields)
    single = (F.col("n_prior") == 1) & (F.col("n_new") == 1)
    differs = F.exists(_field_array(fields, ignore_text), lambda x: x["differs"])
    kind = (
        F.when(F.col("n_prior") == 0, "added")
        .when(F.col("n_new") == 0, "removed")
        .when(~single, "repeated")
        .when(differs, "changed")
        .otherwise("unchanged")
    )
    per_key = v.select(PROJECT, kind.alias("kind"))
    counts = per_key.groupBy(PROJECT).agg(
        *[F.count(F.when(F.col("kind") == k, 1)).alias(k) for k in ("added", "removed", "changed", "unchanged", "repeated")]
    )
    releases = pairs.groupBy(PROJECT).agg(
        F.max(F.when(F.col("side") == "prior", F.col(RELEASE))).alias("prior_release"),
        F.max(F.when(F.col("side") == "new", F.col(RELEASE))).alias("new_release"),
    )
    return releases.join(counts, PROJECT).select(
        PROJECT, "prior_release", "new_release", "added", "removed", "changed", "unchanged", "repeated"
    )
