"""Jobs over data-dictionary releases, name lists and reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formshift.functions.choices import default_choices as default_choices_col
from formshift.operators import dictionary as D
from formshift.plans.audit import audit_drift, audit_report
from formshift.plans.compare import LINE_COLUMNS, compare_releases, compare_report
from formshift.plans.history import definition_history, repeated_variables
from formshift.session import new_run_path
from formshift.sources import DICTIONARY_COLUMNS, load_table, names_from_table, read_dictionary as read_csv
from formshift.sources import write_dictionary_files
from formshift.sources.reports import write_report_table


def _rows(spark, folder):
    return load_table(spark, folder, "dictionary_rows")


def _curated(spark, folder):
    return D.curated_names(load_table(spark, folder, "name_lists"))


def _pairs(spark, folder):
    return D.release_pairs(_rows(spark, folder))


def read_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Each release written as one CSV file and read back, every text intact.

    Fails if a release's file is missing from what was read.
    """
    rows = _rows(spark, folder)
    path = new_run_path(spark, "dictionary_csv")
    write_dictionary_files(rows, path)
    schema = T.StructType(
        [T.StructField("row_pos", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in DICTIONARY_COLUMNS]
        + [T.StructField("project_id", T.LongType()), T.StructField("release", T.StringType())]
    )
    back = read_csv(spark, path, schema=schema)
    missing = rows.select("project_id", "release").distinct().join(
        back.select("project_id", "release").distinct(), ["project_id", "release"], "left_anti"
    )
    lost = missing.limit(1).collect()
    if lost:
        raise FileNotFoundError(f"release file missing for {lost[0].asDict()}")
    return back.select(*LINE_COLUMNS)


def read_name_list(spark: SparkSession, folder: str) -> DataFrame:
    """Name lists as trimmed names; the output order lower-cased."""
    return names_from_table(load_table(spark, folder, "name_lists"))


def default_choices(spark: SparkSession, folder: str) -> DataFrame:
    """Yes/no fields given the standard choice list."""
    rows = _rows(spark, folder)
    choices = default_choices_col(F.col("field_type"), F.col("choices"))
    return rows.select("project_id", "release", "row_pos", "field_type", choices.alias("choices"))


def split_choices(spark: SparkSession, folder: str) -> DataFrame:
    """Choice lists split into levels and labels texts."""
    return D.with_choice_parts(_rows(spark, folder)).select("project_id", "release", "row_pos", "levels", "labels")


def filter_curated(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary lines whose variable is on the curated list."""
    return D.filter_curated(_rows(spark, folder), _curated(spark, folder)).select(*LINE_COLUMNS)


def add_position(spark: SparkSession, folder: str) -> DataFrame:
    """Curated lines with their position in the release file before filtering."""
    numbered = D.add_position(_rows(spark, folder))
    return D.filter_curated(numbered, _curated(spark, folder)).select(
        "project_id", "release", "row_pos", "variable_field_name", "Index"
    )


def drop_header_variables(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary lines without the per-form header copies."""
    return D.drop_header_variables(_rows(spark, folder)).select(
        "project_id", "release", "row_pos", "variable_field_name", "form_name"
    )


def reconcile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns that hold no value in a release."""
    return D.reconcile_columns(_rows(spark, folder), DICTIONARY_COLUMNS)


def match_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Variables of the latest two releases: shared, prior-only or new-only."""
    return D.match_keys(_pairs(spark, folder))


def unmatched_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Whole lines of variables present in only one release of the pair."""
    return D.unmatched_entries(_pairs(spark, folder), LINE_COLUMNS)


def diff_status(spark: SparkSession, folder: str) -> DataFrame:
    """Same or DIFFERENT per shared variable."""
    return D.diff_status(_pairs(spark, folder))


def field_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Each differing field of each shared variable, both values."""
    return D.field_differences(_pairs(spark, folder))


def field_differs(spark: SparkSession, folder: str) -> DataFrame:
    """For every field of every shared variable: does it differ?"""
    return D.field_differs_table(_pairs(spark, folder))


def changed_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Both lines of every DIFFERENT variable."""
    return D.changed_entries(_pairs(spark, folder), LINE_COLUMNS)


def stack_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Both releases of each pair in one table, tagged by side."""
    return D.stack_entries(_pairs(spark, folder), LINE_COLUMNS)


def repeated_dictionary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of variables that sit on more than one line of either release of a
    pair; the comparison reports these instead of comparing them."""
    pairs = _pairs(spark, folder)
    counted = pairs.join(D.key_counts(pairs), [D.PROJECT, D.KEY])
    return counted.where((F.col("n_prior") > 1) | (F.col("n_new") > 1)).select("side", *LINE_COLUMNS)


def audit_drift_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Each differing field of each workbook target variable against each
    project's latest dictionary: the sheet's text and the dictionary's."""
    return audit_drift(load_table(spark, folder, "target_fields"), _rows(spark, folder))["differences"]


def release_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per project, the release pair compared and how many variables were
    added, removed, changed, unchanged or repeated: the headline of a
    comparison report."""
    return D.release_summary(_pairs(spark, folder))


def dictionary_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which wording and answer codes each variable had in which releases. Variables
    repeated within a release can't be followed; they are stored as a report."""
    lines = _rows(spark, folder)
    repeated_variables(lines).write.parquet(new_run_path(spark, "repeated-variables"))
    return definition_history(lines)


def compare_dictionary_releases(spark: SparkSession, folder: str) -> DataFrame:
    """The comparison report of each project's latest two releases, curated variables only."""
    return compare_report(_rows(spark, folder), _curated(spark, folder))


def audit_drift_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per project and workbook target variable: Same, DIFFERENT or sheet_only."""
    return audit_drift(load_table(spark, folder, "target_fields"), _rows(spark, folder))["status"]


def audit_rule_drift(spark: SparkSession, folder: str) -> DataFrame:
    """The per-form drift report against each project's latest curated dictionary."""
    return audit_report(load_table(spark, folder, "target_fields"), _rows(spark, folder), _curated(spark, folder))


def write_report(spark: SparkSession, folder: str, run_date: str | None = None) -> DataFrame:
    """The comparison and audit reports stored as dated tables, split by
    section and run date, the audit also by form.

    Each report is built in one pass and written in one job, so the dictionary
    is not re-read per section. Returns, per written section and partition,
    the number of rows stored.
    """
    run_date = run_date or _dt.date.today().isoformat()
    rows = _rows(spark, folder)
    path = new_run_path(spark, "reports")
    written = {
        "comparison": write_report_table(compare_report(rows), f"{path}/comparison", run_date),
        "audit": write_report_table(audit_report(load_table(spark, folder, "target_fields"), rows), f"{path}/audit", run_date),
    }
    out = None
    for name, p in written.items():
        back = spark.read.parquet(p)
        form = F.col("form") if "form" in back.columns else F.lit(None).cast("string")
        part = back.groupBy(
            F.concat(F.lit(f"{name}_"), F.col("section")).alias("section"),
            F.col("run_date").cast("string").alias("run_date"),
            form.alias("form"),
        ).agg(F.count(F.lit(1)).alias("rows"))
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL stating what each job returns, over the Parquet tables registered
# as views under their names. Tests compare each job with its SQL.

# Text columns of a dictionary line, and the fields compared between releases.
_TEXT = (
    "variable_field_name", "form_name", "section_header", "field_type", "field_label", "choices",
    "field_note", "text_validation", "validation_min", "validation_max", "identifier",
    "branching_logic", "required_field", "custom_alignment", "question_number",
    "matrix_group_name", "matrix_ranking", "field_annotation",
)
_FIELDS = _TEXT[1:]
_LINE = "project_id, release, row_pos, " + ", ".join(_TEXT)

# Each project's latest release ('new') and the one before it ('prior').
_PAIRS_CTE = """
rels AS (
  SELECT project_id, release,
         row_number() OVER (PARTITION BY project_id ORDER BY release DESC) AS rk,
         count(*) OVER (PARTITION BY project_id) AS n
  FROM (SELECT DISTINCT project_id, release FROM dictionary_rows)
),
pairs AS (
  SELECT CASE WHEN r.rk = 1 THEN 'new' ELSE 'prior' END AS side, d.*
  FROM dictionary_rows d JOIN rels r ON d.project_id = r.project_id AND d.release = r.release
  WHERE r.rk <= 2 AND r.n >= 2
),
counts AS (
  SELECT project_id, variable_field_name,
         count(*) FILTER (WHERE side = 'prior') AS np, count(*) FILTER (WHERE side = 'new') AS nn
  FROM pairs GROUP BY project_id, variable_field_name
),
both_sides AS (
  SELECT p.project_id, p.variable_field_name, p AS pr, n AS nw
  FROM pairs p
  JOIN pairs n ON p.project_id = n.project_id AND p.variable_field_name = n.variable_field_name
  JOIN counts c ON c.project_id = p.project_id AND c.variable_field_name = p.variable_field_name
  WHERE p.side = 'prior' AND n.side = 'new' AND c.np = 1 AND c.nn = 1
)
"""


def _differs_sql(a: str, b: str) -> str:
    x, y = f"coalesce({a}, '')", f"coalesce({b}, '')"
    ci = "'[current-instance]=''1'''"
    return f"({x} <> {y} AND NOT contains({x}, {ci}) AND NOT contains({y}, {ci}))"


_STATUS_SQL = (
    "CASE WHEN " + " OR ".join(_differs_sql(f"pr.{f}", f"nw.{f}") for f in _FIELDS) + " THEN 'DIFFERENT' ELSE 'Same' END"
)

READ_DICTIONARY_SQL = f"SELECT {_LINE} FROM dictionary_rows"

READ_NAME_LIST_SQL = r"""
SELECT list_name, line_no,
       CASE WHEN list_name = 'output_order' THEN lower(regexp_replace(line, '^\s+|\s+$', '', 'g'))
            ELSE regexp_replace(line, '^\s+|\s+$', '', 'g') END AS name
FROM name_lists
"""

DEFAULT_CHOICES_SQL = """
SELECT project_id, release, row_pos, field_type,
       CASE WHEN field_type = 'yesno' THEN '1, Yes | 0, No' ELSE choices END AS choices
FROM dictionary_rows
"""

SPLIT_CHOICES_SQL = r"""
WITH filled AS (
  SELECT project_id, release, row_pos,
         CASE WHEN field_type = 'yesno' THEN '1, Yes | 0, No' ELSE choices END AS c
  FROM dictionary_rows
),
items AS (
  SELECT project_id, release, row_pos, c,
         list_transform(string_split(c, '|'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS it
  FROM filled
)
SELECT project_id, release, row_pos,
       CASE WHEN c IS NULL OR c = '' THEN NULL ELSE array_to_string(list_transform(it, lambda x:
         CASE WHEN strpos(x, ', ') > 0 THEN regexp_replace(x[1:strpos(x, ', ') - 1], '^\s+|\s+$', '', 'g') ELSE x END),
         ' | ') END AS levels,
       CASE WHEN c IS NULL OR c = '' THEN NULL ELSE array_to_string(list_transform(it, lambda x:
         CASE WHEN strpos(x, ', ') > 0 THEN regexp_replace(x[strpos(x, ', ') + 2:], '^\s+|\s+$', '', 'g') ELSE 'NA' END),
         ' | ') END AS labels
FROM items
"""

DICTIONARY_HISTORY_SQL = f"""
WITH parts AS ({SPLIT_CHOICES_SQL}),
releases AS (
  SELECT project_id, release, row_number() OVER (PARTITION BY project_id ORDER BY release) AS n,
         count(*) OVER (PARTITION BY project_id) AS latest
  FROM (SELECT DISTINCT project_id, release FROM dictionary_rows)
),
entries AS (
  SELECT project_id, release, n, latest, variable_field_name, field_label, levels, labels,
         [coalesce(field_label, ''), coalesce(levels, ''), coalesce(labels, '')] AS wording
  FROM dictionary_rows JOIN parts USING (project_id, release, row_pos) JOIN releases USING (project_id, release)
  WHERE (project_id, variable_field_name) NOT IN (
    SELECT (project_id, variable_field_name) FROM dictionary_rows GROUP BY project_id, release, variable_field_name HAVING count(*) > 1)
),
starts AS (
  SELECT e.* FROM entries e ANTI JOIN entries p
  ON p.project_id = e.project_id AND p.variable_field_name = e.variable_field_name AND p.n = e.n - 1 AND p.wording = e.wording
),
ends AS (
  SELECT e.*, EXISTS (FROM entries f WHERE f.project_id = e.project_id AND f.variable_field_name = e.variable_field_name AND f.n = e.n + 1) AS goes_on
  FROM entries e ANTI JOIN entries f
  ON f.project_id = e.project_id AND f.variable_field_name = e.variable_field_name AND f.n = e.n + 1 AND f.wording = e.wording
)
SELECT s.project_id, s.variable_field_name,
       row_number() OVER (PARTITION BY s.project_id, s.variable_field_name ORDER BY s.n) AS version,
       s.release AS first_release, e.release AS last_release, s.field_label, s.levels, s.labels,
       CASE WHEN e.n = e.latest THEN 'current' WHEN e.goes_on THEN 'changed' ELSE 'dropped' END AS ending
FROM starts s ASOF JOIN ends e
ON s.project_id = e.project_id AND s.variable_field_name = e.variable_field_name AND s.n <= e.n
"""

_CURATED_CTE = r"""
curated AS (
  SELECT DISTINCT regexp_replace(line, '^\s+|\s+$', '', 'g') AS name FROM name_lists WHERE list_name = 'curated'
)
"""

FILTER_CURATED_SQL = f"""
WITH {_CURATED_CTE}
SELECT {_LINE} FROM dictionary_rows WHERE variable_field_name IN (SELECT name FROM curated)
"""

ADD_POSITION_SQL = f"""
WITH {_CURATED_CTE},
numbered AS (
  SELECT project_id, release, row_pos, variable_field_name,
         CAST(row_number() OVER (PARTITION BY project_id, release ORDER BY row_pos) AS BIGINT) AS "Index"
  FROM dictionary_rows
)
SELECT * FROM numbered WHERE variable_field_name IN (SELECT name FROM curated)
"""

DROP_HEADER_VARIABLES_SQL = """
SELECT project_id, release, row_pos, variable_field_name, form_name
FROM dictionary_rows
WHERE NOT coalesce(contains(variable_field_name, '__' || regexp_replace(form_name, '^form_', '')), false)
"""

RECONCILE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT project_id, release, '{c}' AS \"column\" FROM dictionary_rows GROUP BY project_id, release HAVING count({c}) = 0"
    for c in _TEXT
)

MATCH_KEYS_SQL = f"""
WITH {_PAIRS_CTE}
SELECT project_id, variable_field_name,
       CASE WHEN np > 0 AND nn > 0 THEN 'matched' WHEN np > 0 THEN 'prior_only' ELSE 'new_only' END AS status
FROM counts
"""

UNMATCHED_ENTRIES_SQL = f"""
WITH {_PAIRS_CTE}
SELECT p.side, {", ".join("p." + c for c in ("project_id", "release", "row_pos", *_TEXT))}
FROM pairs p JOIN counts c ON c.project_id = p.project_id AND c.variable_field_name = p.variable_field_name
WHERE (p.side = 'prior' AND c.nn = 0) OR (p.side = 'new' AND c.np = 0)
"""

DIFF_STATUS_SQL = f"""
WITH {_PAIRS_CTE}
SELECT project_id, variable_field_name, {_STATUS_SQL} AS status FROM both_sides
"""

FIELD_DIFFERS_SQL = f"WITH {_PAIRS_CTE} " + " UNION ALL ".join(
    f"SELECT project_id, variable_field_name, '{f}' AS field, {_differs_sql(f'pr.{f}', f'nw.{f}')} AS differs FROM both_sides"
    for f in _FIELDS
)

FIELD_DIFFERENCES_SQL = f"WITH {_PAIRS_CTE} " + " UNION ALL ".join(
    f"SELECT project_id, variable_field_name AS \"Variable\", '{f}' AS \"Field\", pr.{f} AS \"PriorDict\", "
    f"nw.{f} AS \"NewDict\" FROM both_sides WHERE {_differs_sql(f'pr.{f}', f'nw.{f}')}"
    for f in _FIELDS
)

CHANGED_ENTRIES_SQL = f"""
WITH {_PAIRS_CTE},
changed AS (SELECT project_id, variable_field_name FROM both_sides WHERE {_STATUS_SQL} = 'DIFFERENT')
SELECT p.side, {", ".join("p." + c for c in ("project_id", "release", "row_pos", *_TEXT))}
FROM pairs p JOIN changed c ON c.project_id = p.project_id AND c.variable_field_name = p.variable_field_name
"""

STACK_ENTRIES_SQL = f"WITH {_PAIRS_CTE} SELECT side, {_LINE} FROM pairs"

# Each project's latest release as upper-cased keys on one line, with levels and labels,
# every project, and the form code of every workbook.
_AUDIT_CTE = r"""
WITH latest AS (
  SELECT d.* FROM dictionary_rows d
  JOIN (SELECT project_id, max(release) AS release FROM dictionary_rows GROUP BY project_id) m
    ON d.project_id = m.project_id AND d.release = m.release
),
filled AS (
  SELECT project_id, upper(variable_field_name) AS k, field_label,
         CASE WHEN field_type = 'yesno' THEN '1, Yes | 0, No' ELSE choices END AS c
  FROM latest
),
items AS (
  SELECT *, list_transform(string_split(c, '|'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS it FROM filled
),
dict AS (
  SELECT project_id, k, field_label,
         CASE WHEN c IS NULL OR c = '' THEN NULL ELSE array_to_string(list_transform(it, lambda x:
           CASE WHEN strpos(x, ', ') > 0 THEN regexp_replace(x[1:strpos(x, ', ') - 1], '^\s+|\s+$', '', 'g') ELSE x END),
           ' | ') END AS levels,
         CASE WHEN c IS NULL OR c = '' THEN NULL ELSE array_to_string(list_transform(it, lambda x:
           CASE WHEN strpos(x, ', ') > 0 THEN regexp_replace(x[strpos(x, ', ') + 2:], '^\s+|\s+$', '', 'g') ELSE 'NA' END),
           ' | ') END AS labels
  FROM items
),
single AS (
  SELECT project_id, k, any_value(field_label) AS field_label, any_value(levels) AS levels, any_value(labels) AS labels
  FROM dict GROUP BY project_id, k HAVING count(*) = 1
),
projects AS (SELECT DISTINCT project_id FROM dictionary_rows),
forms AS (
  SELECT file, (SELECT f FROM unnest(['A1', 'A2', 'A3', 'A4', 'A5_D2', 'B1', 'B4', 'B5', 'B6', 'B7', 'B8', 'B9', 'C2',
                                      'D1a_D1b']) AS t(f)
                WHERE contains(file, f) ORDER BY length(f) DESC, f LIMIT 1) AS form
  FROM (SELECT DISTINCT file FROM target_fields)
)
"""

AUDIT_DRIFT_STATUS_SQL = _AUDIT_CTE + """
SELECT p.project_id, t.file, t.variable, fm.form,
       CASE WHEN s.k IS NULL THEN 'sheet_only'
            WHEN coalesce(t.field_label, '') <> coalesce(s.field_label, '')
              OR coalesce(t.response_levels, '') <> coalesce(s.levels, '')
              OR coalesce(t.response_labels, '') <> coalesce(s.labels, '') THEN 'DIFFERENT'
            ELSE 'Same' END AS status
FROM projects p CROSS JOIN target_fields t
JOIN forms fm ON fm.file = t.file
LEFT JOIN single s ON s.project_id = p.project_id AND s.k = upper(t.variable)
"""

REPEATED_DICTIONARY_KEYS_SQL = f"""
WITH {_PAIRS_CTE}
SELECT p.side, {", ".join("p." + c for c in ("project_id", "release", "row_pos", *_TEXT))}
FROM pairs p JOIN counts c ON c.project_id = p.project_id AND c.variable_field_name = p.variable_field_name
WHERE c.np > 1 OR c.nn > 1
"""

AUDIT_DRIFT_DIFFERENCES_SQL = _AUDIT_CTE + """, grid AS (
  SELECT p.project_id, t.file, t.variable, fm.form, t.field_label, t.response_levels, t.response_labels,
         s.field_label AS d_label, s.levels AS d_levels, s.labels AS d_labels
  FROM projects p CROSS JOIN target_fields t
  JOIN forms fm ON fm.file = t.file
  JOIN single s ON s.project_id = p.project_id AND s.k = upper(t.variable)
)
SELECT project_id, file, form, variable AS "Variable", 'field_label' AS "Field", field_label AS "Crosswalk",
       d_label AS "NewDict" FROM grid WHERE coalesce(field_label, '') <> coalesce(d_label, '')
UNION ALL
SELECT project_id, file, form, variable, 'response_levels', response_levels, d_levels
FROM grid WHERE coalesce(response_levels, '') <> coalesce(d_levels, '')
UNION ALL
SELECT project_id, file, form, variable, 'response_labels', response_labels, d_labels
FROM grid WHERE coalesce(response_labels, '') <> coalesce(d_labels, '')
"""

RELEASE_SUMMARY_SQL = f"""
WITH {_PAIRS_CTE},
kinds AS (
  SELECT c.project_id,
         CASE WHEN c.np = 0 THEN 'added' WHEN c.nn = 0 THEN 'removed'
              WHEN NOT (c.np = 1 AND c.nn = 1) THEN 'repeated'
              WHEN b.status = 'DIFFERENT' THEN 'changed' ELSE 'unchanged' END AS kind
  FROM counts c
  LEFT JOIN (SELECT project_id, variable_field_name, {_STATUS_SQL} AS status FROM both_sides) b
    ON b.project_id = c.project_id AND b.variable_field_name = c.variable_field_name
)
SELECT r.project_id, r.prior_release, r.new_release,
       count(*) FILTER (WHERE kind = 'added') AS added, count(*) FILTER (WHERE kind = 'removed') AS removed,
       count(*) FILTER (WHERE kind = 'changed') AS changed, count(*) FILTER (WHERE kind = 'unchanged') AS unchanged,
       count(*) FILTER (WHERE kind = 'repeated') AS repeated
FROM (SELECT project_id, max(release) FILTER (WHERE side = 'prior') AS prior_release,
             max(release) FILTER (WHERE side = 'new') AS new_release
      FROM pairs GROUP BY project_id) r
JOIN kinds k ON k.project_id = r.project_id
GROUP BY r.project_id, r.prior_release, r.new_release
"""
