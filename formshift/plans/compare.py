"""Dictionary comparison report: what changed between two releases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formshift.functions.compare import CURRENT_INSTANCE
from formshift.operators import dictionary as D
from formshift.sources.dictionary import DICTIONARY_COLUMNS

REPORT_COLUMNS = (
    ("section", "string"),
    ("project_id", "bigint"),
    ("variable_field_name", "string"),
    ("side", "string"),
    ("release", "string"),
    ("row_pos", "bigint"),
    ("Index", "bigint"),
    ("field", "string"),
    ("prior_value", "string"),
    ("new_value", "string"),
    ("status", "string"),
)

LINE_COLUMNS = ("project_id", "release", "row_pos", *DICTIONARY_COLUMNS)

# An array of report rows, as a type name.
_REPORT_ROWS = "array<struct<" + ",".join(f"{n}:{t}" for n, t in REPORT_COLUMNS) + ">>"


def compare_releases(
    rows: DataFrame,
    curated: DataFrame | None = None,
    fields=D.COMPARED_FIELDS,
    ignore_text=CURRENT_INSTANCE,
    ignore_keys=(),
) -> dict:
    """The comparison sections for each project's latest two releases.

    Lines are numbered within their release (``Index``) before the curated
    filter. Returns ``unmatched`` (lines whose variable is in one release
    only), ``status`` (Same / DIFFERENT / Ignored per shared variable),
    ``changed`` (both lines of each DIFFERENT variable), ``differences`` (one
    row per differing field) and ``repeated`` (lines of variables on several
    lines of a release, reported instead of compared).
    """
    numbered = D.add_position(rows)
    kept = D.filter_curated(numbered, curated)
    pairs = D.release_pairs(kept)
    cols = (*rows.columns, "Index")
    counts = D.key_counts(D.release_pairs(D.filter_curated(rows.select(D.PROJECT, D.RELEASE, D.KEY), curated)))
    lines = D.keyed_lines(pairs, fields, ignore_text, counts=counts)
    other = F.when(F.col("side") == "prior", F.col("n_new")).otherwise(F.col("n_prior"))
    unmatched = lines.where(other == 0).select("side", *cols)
    changed = lines.where(F.col("status") == "DIFFERENT").select("side", *cols)
    repeated = lines.where((F.col("n_prior") > 1) | (F.col("n_new") > 1)).select("side", *cols)
    # One line per compared key carries the key's status and field array.
    compared = lines.where((F.col("side") == "new") & F.col("status").isNotNull())
    key_status = F.col("status")
    if ignore_keys:
        key_status = F.when(F.col(D.KEY).isin(*ignore_keys), "Ignored").otherwise(key_status)
    status = compared.select(D.PROJECT, D.KEY, key_status.alias("status"))
    differences = compared.select(D.PROJECT, D.KEY, F.inline(F.filter("fields", lambda x: x["differs"]))).select(
        D.PROJECT,
        F.col(D.KEY).alias("Variable"),
        F.col("field").alias("Field"),
        F.col("prior").alias("PriorDict"),
        F.col("new").alias("NewDict"),
    )
    return {
        "unmatched": unmatched,
        "status": status,
        "changed": changed,
        "differences": differences,
        "repeated": repeated,
    }


def _long(df: DataFrame, section: str, present: dict) -> DataFrame:
    cols = []
    for name, dtype in REPORT_COLUMNS:
        if name == "section":
            cols.append(F.lit(section).alias(name))
        elif name in present:
            cols.append(present[name].cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def report_table(sections: dict) -> DataFrame:
    """All sections as one long table (section, project, variable, side, ...)."""
    line = {c: F.col(c) for c in ("project_id", "variable_field_name", "side", "release", "row_pos", "Index")}
    parts = [
        _long(sections["unmatched"], "unmatched", line),
        _long(sections["changed"], "changed", line),
        _long(sections["repeated"], "repeated", line),
        _long(
            sections["status"],
            "status",
            {"project_id": F.col("project_id"), "variable_field_name": F.col("variable_field_name"), "status": F.col("status")},
        ),
        _long(
            sections["differences"],
            "differences",
            {
                "project_id": F.col("project_id"),
                "variable_field_name": F.col("Variable"),
                "field": F.col("Field"),
                "prior_value": F.col("PriorDict"),
                "new_value": F.col("NewDict"),
            },
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compare_report(
    rows: DataFrame,
    curated: DataFrame | None = None,
    fields=D.COMPARED_FIELDS,
    ignore_text=CURRENT_INSTANCE,
    ignore_keys=(),
) -> DataFrame:
    """The comparison of each project's latest two releases as one long table
    (the columns of ``REPORT_COLUMNS``), built in a single pass.

    Lines get their variable's line counts (a map-side-combined aggregate over
    a plan that reads only keys) and meet the other version of a compared
    variable in one salted window (see ``keyed_lines``). Each line then
    generates its own report rows: ``unmatched``, ``changed`` and ``repeated``
    rows for the line itself, and on the new side of a compared variable its
    ``status`` row and one ``differences`` row per differing field. One pass
    over the lines serves all sections; nothing is unioned or recomputed.
    """
    numbered = D.add_position(rows)
    pairs = D.release_pairs(D.filter_curated(numbered, curated))
    # Line counts need no positions, so they come from a plan that reads only keys.
    counts = D.key_counts(D.release_pairs(D.filter_curated(rows.select(D.PROJECT, D.RELEASE, D.KEY), curated)))
    lines = D.keyed_lines(pairs, fields, ignore_text, counts=counts)

    def entry(section, **values):
        out = []
        for name, dtype in REPORT_COLUMNS:
            if name == "section":
                v = F.lit(section)
            else:
                v = values.get(name, F.lit(None))
            out.append(v.cast(dtype).alias(name))
        return F.struct(*out)

    line = {c: F.col(c) for c in ("project_id", "variable_field_name", "side", "release", "row_pos", "Index")}
    other = F.when(F.col("side") == "prior", F.col("n_new")).otherwise(F.col("n_prior"))
    compared = (F.col("side") == "new") & F.col("status").isNotNull()
    key_status = F.col("status")
    if ignore_keys:
        key_status = F.when(F.col(D.KEY).isin(*ignore_keys), "Ignored").otherwise(key_status)
    own = F.array(
        F.when(other == 0, entry("unmatched", **line)),
        F.when(F.col("status") == "DIFFERENT", entry("changed", **line)),
        F.when((F.col("n_prior") > 1) | (F.col("n_new") > 1), entry("repeated", **line)),
        F.when(compared, entry("status", project_id=F.col("project_id"),
                               variable_field_name=F.col(D.KEY), status=key_status)),
    )
    diffs = F.when(
        compared,
        F.transform(
            F.filter("fields", lambda x: x["differs"]),
            lambda x: entry("differences", project_id=F.col("project_id"), variable_field_name=F.col(D.KEY),
                            field=x["field"], prior_value=x["prior"], new_value=x["new"]),
        ),
    ).otherwise(F.array().cast(_REPORT_ROWS))
    rows_out = F.filter(F.concat(own, diffs), lambda x: x.isNotNull())
    return lines.select(F.inline(rows_out))


def compare_dictionaries(
    prior: DataFrame,
    new: DataFrame,
    curated: DataFrame | None = None,
    fields=None,
    ignore_text=CURRENT_INSTANCE,
    ignore_keys=(),
) -> dict:
    """Compare two dictionaries given as their own tables (two files' lines),
    returning the sections of :func:`compare_releases`.

    Both need ``variable_field_name`` and ``row_pos`` (the line's position in
    its file, as :func:`formshift.sources.read_dictionary` gives with
    ``positions=True``). Columns are reconciled first: a column only the prior
    has is dropped if it holds no value and is an error otherwise; a column only
    the new one has is compared with null. The sides are set by the
    arguments: ``release`` becomes ``1`` (prior) and ``2`` (new), and without a
    ``project_id`` column both get project 0. ``fields`` defaults to every text
    column of the new dictionary but the key and ``release``.
    """
    prior_only = [c for c in prior.columns if c not in new.columns]
    if prior_only:
        counts = prior.agg(*[F.count(F.col(c)).alias(c) for c in prior_only]).first()
        filled = [c for c in prior_only if counts[c]]
        if filled:
            raise ValueError(f"columns only the prior dictionary has hold values: {filled}")
        prior = prior.drop(*prior_only)
    for f in new.schema.fields:
        if f.name not in prior.columns:
            prior = prior.withColumn(f.name, F.lit(None).cast(f.dataType))
    sides = []
    for df, release in ((prior, "1"), (new, "2")):
        if D.PROJECT not in df.columns:
            df = df.withColumn(D.PROJECT, F.lit(0).cast("long"))
        sides.append(df.withColumn(D.RELEASE, F.lit(release)))
    rows = sides[0].unionByName(sides[1].select(*sides[0].columns))
    if fields is None:
        skip = {D.PROJECT, D.RELEASE, D.KEY, "row_pos"}
        fields = [f.name for f in new.schema.fields if f.name not in skip and isinstance(f.dataType, T.StringType)]
    return compare_releases(rows, curated, fields, ignore_text, ignore_keys)
