"""Drift audit: do the workbooks' target-variable sheets still agree with the
current dictionary?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formshift.functions.compare import field_differs
from formshift.functions.forms import tag_form
from formshift.operators import dictionary as D
from formshift.profile import FORM_CODES

# Sheet column -> dictionary column compared with it.
DRIFT_FIELDS = (("field_label", "field_label"), ("response_levels", "levels"), ("response_labels", "labels"))

# Parts into which the sheet rows are dealt to meet the projects.
SHEET_CHUNKS = 64


def dictionary_side(rows: DataFrame, curated: DataFrame | None = None) -> DataFrame:
    """Each project's latest release, curated, with levels and labels and an
    upper-cased key; keys on several lines of the release are left out."""
    latest = D.filter_curated(D.latest_release(rows), curated)
    parts = D.with_choice_parts(latest)
    keyed = parts.withColumn("key", F.upper(F.col(D.KEY)))
    counts = keyed.groupBy(D.PROJECT, "key").agg(
        F.count(F.lit(1)).alias("__n"),
        F.first(F.struct(D.KEY, "field_label", "levels", "labels")).alias("d"),
    )
    return counts.where(F.col("__n") == 1).select(D.PROJECT, "key", "d.*")


def sheet_side(sheets: DataFrame, forms=FORM_CODES) -> DataFrame:
    """Target-variable rows with an upper-cased key and the file's form code."""
    return sheets.select(
        "file",
        "variable",
        "field_label",
        "response_levels",
        "response_labels",
        tag_form(F.col("file"), forms).alias("form"),
        F.upper(F.col("variable")).alias("key"),
    )


def _every_project(projects: DataFrame, sheets: DataFrame) -> DataFrame:
    """Every (project, sheet row). Sheet rows are dealt into chunks and each project
    meets every chunk, so the product spreads over tasks at any size."""
    chunked = sheets.withColumn("__chunk", F.pmod(F.xxhash64("file", "variable"), F.lit(SHEET_CHUNKS)))
    chunks = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHEET_CHUNKS - 1).cast("long")))
    return projects.withColumn("__chunk", chunks).join(chunked, "__chunk").drop("__chunk")


def compared_sheet_rows(sheets: DataFrame, rows: DataFrame, curated: DataFrame | None = None, forms=FORM_CODES) -> DataFrame:
    """Every (project, sheet row) with its dictionary line's values
    (``dict_variable``, ``dict_field_label``, ``dict_levels``, ``dict_labels``),
    a ``pairs`` array of (field, sheet, dict, differs) and a ``status``:
    ``sheet_only``, ``DIFFERENT`` or ``Same``."""
    dic = dictionary_side(rows, curated)
    sheet = sheet_side(sheets, forms)
    projects = D.rank_releases(rows).where(F.col("rank") == 1).select(D.PROJECT)
    grid = _every_project(projects, sheet)
    d = dic.select(
        D.PROJECT,
        "key",
        F.col(D.KEY).alias("dict_variable"),
        F.col("field_label").alias("dict_field_label"),
        F.col("levels").alias("dict_levels"),
        F.col("labels").alias("dict_labels"),
    )
    joined = grid.join(d, [D.PROJECT, "key"], "left")
    pairs = F.array(
        *[
            F.struct(
                F.lit(s).alias("field"),
                F.col(s).alias("sheet"),
                F.col(f"dict_{t}").alias("dict"),
                field_differs(F.col(s), F.col(f"dict_{t}"), None).alias("differs"),
            )
            for s, t in DRIFT_FIELDS
        ]
    )
    status = (
        F.when(F.col("dict_variable").isNull(), "sheet_only")
        .when(F.exists("pairs", lambda x: x["differs"]), "DIFFERENT")
        .otherwise("Same")
    )
    return joined.withColumn("pairs", pairs).withColumn("status", status)


def audit_drift(sheets: DataFrame, rows: DataFrame, curated: DataFrame | None = None, forms=FORM_CODES) -> dict:
    """Per project and sheet row: ``sheet_only``, ``DIFFERENT`` or ``Same``,
    comparing label, levels and labels as whole texts. Returns ``status``,
    ``unmatched`` (sheet-only rows), ``changed`` (both versions of DIFFERENT
    rows) and ``differences`` (Variable, Field, Crosswalk, NewDict)."""
    compared = compared_sheet_rows(sheets, rows, curated, forms)
    unmatched = compared.where(F.col("status") == "sheet_only").select(
        D.PROJECT, "file", "form", "variable", "field_label", "response_levels", "response_labels"
    )
    diff = compared.where(F.col("status") == "DIFFERENT")
    changed = diff.select(
        D.PROJECT, "file", "form", F.lit("sheet").alias("side"), "variable", "field_label",
        F.col("response_levels").alias("levels"), F.col("response_labels").alias("labels"),
    ).unionByName(
        diff.select(
            D.PROJECT, "file", "form", F.lit("dictionary").alias("side"), F.col("dict_variable").alias("variable"),
            F.col("dict_field_label").alias("field_label"), F.col("dict_levels").alias("levels"),
            F.col("dict_labels").alias("labels"),
        )
    )
    differences = diff.select(D.PROJECT, "file", "form", "variable", F.inline(F.filter("pairs", lambda x: x["differs"]))).select(
        D.PROJECT, "file", "form", F.col("variable").alias("Variable"), F.col("field").alias("Field"),
        F.col("sheet").alias("Crosswalk"), F.col("dict").alias("NewDict"),
    )
    return {
        "status": compared.select(D.PROJECT, "file", "variable", "form", "status"),
        "unmatched": unmatched,
        "changed": changed,
        "differences": differences,
    }


def audit_report_table(sections: dict) -> DataFrame:
    """All audit sections as one long table."""
    cols = ("section", "project_id", "file", "form", "variable", "side", "field", "sheet_value", "dict_value", "status")

    def shape(df, section, present):
        return df.select(
            *[
                (F.lit(section) if c == "section" else present.get(c, F.lit(None))).cast(
                    "bigint" if c == "project_id" else "string"
                ).alias(c)
                for c in cols
            ]
        )

    base = {c: F.col(c) for c in ("project_id", "file", "form", "variable")}
    return (
        shape(sections["status"], "status", {**base, "status": F.col("status")})
        .unionByName(shape(sections["unmatched"], "unmatched", base))
        .unionByName(
            shape(
                sections["changed"].withColumn("v", F.concat_ws(" || ", "field_label", "levels", "labels")),
                "changed",
                {**base, "side": F.col("side"), "sheet_value": F.col("v")},
            )
        )
        .unionByName(
            shape(
                sections["differences"],
                "differences",
                {
                    "project_id": F.col("project_id"), "file": F.col("file"), "form": F.col("form"),
                    "variable": F.col("Variable"), "field": F.col("Field"),
                    "sheet_value": F.col("Crosswalk"), "dict_value": F.col("NewDict"),
                },
            )
        )
    )


# Columns of the audit report table and their types.
AUDIT_REPORT_COLUMNS = (
    ("section", "string"), ("project_id", "bigint"), ("file", "string"), ("form", "string"),
    ("variable", "string"), ("side", "string"), ("field", "string"), ("sheet_value", "string"),
    ("dict_value", "string"), ("status", "string"),
)
_AUDIT_ROWS = "array<struct<" + ",".join(f"{n}:{t}" for n, t in AUDIT_REPORT_COLUMNS) + ">>"


def audit_report(sheets: DataFrame, rows: DataFrame, curated: DataFrame | None = None, forms=FORM_CODES) -> DataFrame:
    """The drift audit as one long table, built in a single pass: each compared
    sheet row generates its ``status`` row, an ``unmatched`` row if it is
    sheet-only, two ``changed`` rows (sheet and dictionary versions) if it
    differs, and one ``differences`` row per differing field. Equal to
    :func:`audit_report_table` over :func:`audit_drift`."""
    compared = compared_sheet_rows(sheets, rows, curated, forms)

    def entry(section, **values):
        return F.struct(
            *[
                (F.lit(section) if n == "section" else values.get(n, F.lit(None))).cast(t).alias(n)
                for n, t in AUDIT_REPORT_COLUMNS
            ]
        )

    base = {c: F.col(c) for c in ("project_id", "file", "form", "variable")}
    differs = F.col("status") == "DIFFERENT"
    sheet_text = F.concat_ws(" || ", "field_label", "response_levels", "response_labels")
    dict_text = F.concat_ws(" || ", "dict_field_label", "dict_levels", "dict_labels")
    own = F.array(
        entry("status", **base, status=F.col("status")),
        F.when(F.col("status") == "sheet_only", entry("unmatched", **base)),
        F.when(differs, entry("changed", **base, side=F.lit("sheet"), sheet_value=sheet_text)),
        F.when(differs, entry("changed", **{**base, "variable": F.col("dict_variable")}, side=F.lit("dictionary"),
                              sheet_value=dict_text)),
    )
    diffs = F.when(
        differs,
        F.transform(
            F.filter("pairs", lambda x: x["differs"]),
            lambda x: entry("differences", **base, field=x["field"], sheet_value=x["sheet"], dict_value=x["dict"]),
        ),
    ).otherwise(F.array().cast(_AUDIT_ROWS))
    return compared.select(F.inline(F.filter(F.concat(own, diffs), lambda x: x.isNotNull())))
