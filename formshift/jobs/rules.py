"""Jobs over rule documents and mapping sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formshift.functions.forms import tag_form as tag_form_col
from formshift.operators import rules as ops
from formshift.plans.codes import outdated_codes, reverse_level_maps
from formshift.plans.sites import mapping_agreement
from formshift.profile import FORM_CODES, study_profile
from formshift.session import new_run_path
from formshift.sources import flatten_rule_documents, load_table, read_rule_documents, sheet_rows, write_rules as write_docs
from formshift.sources.rules import CLASS_LISTS, RULE_DOCUMENT_SCHEMA, export_rule_files as export_docs

# Headers of a mapping workbook's sheets and the columns they fill.
MAPPING_HEADERS = {
    "Source data element": "source_element", "Target data element": "target_element", "Mapping type": "mapping_type",
    "Source value": "source_value", "Target value": "target_value", "Reversible": "reversible",
    "Notes and discussion points": "notes", "Special mapping": "special_mapping",
    "Conformity change": "conformity_change", "Data type change": "data_type_change", "Change in form": "change_in_form",
}
TARGET_HEADERS = {
    "Target data element name": "variable", "Target form": "form", "Field label": "field_label",
    "Response LEVELS": "response_levels", "Response LABELS": "response_labels",
}
MAPPING_SHEET, TARGET_SHEET, DECISION_SHEET = "^Template Mappings$", "Target Fields$", "Mappings - Decisions$"


def _rule_table(spark, folder):
    return flatten_rule_documents(load_table(spark, folder, "rule_documents"))


def _mappings(spark, folder):
    return load_table(spark, folder, "mapping_rows")


def _variables(spark, folder):
    return load_table(spark, folder, "target_fields")


def read_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The rule documents as a flat rule table."""
    return _rule_table(spark, folder)


def write_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule documents written as one JSON document each and read back."""
    docs = load_table(spark, folder, "rule_documents")
    path = new_run_path(spark, "rule_documents_json")
    write_docs(docs, path)
    return read_rule_documents(spark, path).select(*[f.name for f in RULE_DOCUMENT_SCHEMA.fields])


def resolve_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Rule names lower-cased, per-form header names swapped for record columns."""
    return ops.resolve_aliases(_rule_table(spark, folder), study_profile().aliases)


def tag_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Each rule entry tagged level, conformity, structured or inert."""
    return ops.tag_entries(_rule_table(spark, folder))


def level_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Each rule's level entries merged into one ordered map."""
    return ops.level_maps(_rule_table(spark, folder))


def reverse_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Code maps that turn target records back into source records."""
    return reverse_level_maps(_rule_table(spark, folder))


def outdated_rule_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Rules to revise after a dictionary update: they write codes that a project's
    latest dictionary doesn't offer."""
    return outdated_codes(_rule_table(spark, folder), load_table(spark, folder, "dictionary_rows"))


def domains_match(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule: do the source and target conformity texts describe the same values?"""
    return ops.domains_match(_rule_table(spark, folder))


def order_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule precedence: file, class order, position."""
    return ops.order_rules(_rule_table(spark, folder))


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Mapping-sheet cells without carriage-return escapes or surrounding whitespace."""
    return ops.clean_text(_mappings(spark, folder))


def normalize_rule_values(spark: SparkSession, folder: str) -> DataFrame:
    """Mapping values ready for nesting."""
    return ops.normalize_rule_values(_mappings(spark, folder)).select(
        "file", "row_pos", "source_value", "target_value", "reversible", "notes"
    )


def classify_targets(spark: SparkSession, folder: str) -> DataFrame:
    """The rule class of each workbook target."""
    return ops.classify_targets(_mappings(spark, folder))


def attach_class(spark: SparkSession, folder: str) -> DataFrame:
    """Each mapping row with its target's class."""
    return ops.attach_class(_mappings(spark, folder)).select("file", "row_pos", "target_element", "class")


def attach_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Mapping rows joined to their workbook's target variables."""
    return ops.attach_dictionary(_mappings(spark, folder), _variables(spark, folder))


def nest_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Classified mapping rows nested into the four class lists, per workbook."""
    joined = ops.attach_dictionary(_mappings(spark, folder), _variables(spark, folder))
    return ops.nest_rules(ops.normalize_rule_values(ops.attach_class(joined)))


def build_rule_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rule documents built from the mapping and target-variable sheets."""
    return ops.build_rule_documents(_mappings(spark, folder), _variables(spark, folder))


def rebuilt_rule_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Where the stored rule documents depart from what the mapping sheets build
    now: rules only one side has, rules whose class moved, and rules whose value
    pairs were edited. Review this before replacing stored rules with a rebuild."""
    built = flatten_rule_documents(ops.build_rule_documents(_mappings(spark, folder), _variables(spark, folder)))
    return ops.rule_drift(_rule_table(spark, folder), built)


def export_rule_files(spark: SparkSession, folder: str) -> DataFrame:
    """The rule documents as one JSON file each, in the layout that existing
    migration scripts read, and the rule table read back from those files."""
    path = new_run_path(spark, "rule-files")
    export_docs(load_table(spark, folder, "rule_documents"), path)
    table = flatten_rule_documents(read_rule_documents(spark, path, layout="legacy"))
    names = F.create_map(*[F.lit(x) for name, col in CLASS_LISTS for x in (name, col.title())])
    return table.withColumn("rule_class", names[F.col("rule_class")]).withColumnRenamed("rule_class", "class_list")


def _workbooks(spark, folder, name):
    return load_table(spark, folder, "workbook_files").select(F.col(name).alias("file"), "content")


def ingest_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """The mapping sheets of all sites' workbooks as one table of sheet rows."""
    return sheet_rows(_workbooks(spark, folder, "file_name"), MAPPING_SHEET, columns=MAPPING_HEADERS)


def build_rules_from_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Each site's workbooks turned into rule documents, written as JSON, and their
    rules. File names repeat between sites, so a document is named by its workbook's id."""
    books = _workbooks(spark, folder, "workbook_id").withColumn("file", F.col("file").cast("string"))
    path = new_run_path(spark, "workbook-mappings")
    sheet_rows(books, MAPPING_SHEET, columns=MAPPING_HEADERS).write.parquet(path)
    mappings = spark.read.parquet(path)
    docs = ops.build_rule_documents(mappings, sheet_rows(books, TARGET_SHEET, columns=TARGET_HEADERS))
    path = new_run_path(spark, "workbook-rules")
    write_docs(docs, path)
    return flatten_rule_documents(read_rule_documents(spark, path)).select(
        F.substring_index("file", "_", 1).cast("long").alias("workbook_id"),
        "rule_class", "rule_pos", "entry_pos", "source", "target", "kind",
        "source_value", "target_value", "reversible", "note",
    )


def check_site_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the rules left to each site stand in its mapping sheet by now:
    ``adopted``, ``changed`` (with another target value) or ``open``."""
    books = _workbooks(spark, folder, "workbook_id")
    decisions, mappings = (
        ops.clean_text(sheet_rows(books, sheet, columns=MAPPING_HEADERS)) for sheet in (DECISION_SHEET, MAPPING_SHEET))
    return ops.decision_status(decisions, mappings).select(
        F.col("file").alias("workbook_id"), F.col("row_pos").alias("sheet_row"), F.col("source_element").alias("source"),
        F.col("target_element").alias("target"), F.col("mapping_type").alias("kind"), "source_value", "target_value", "status")


def compare_site_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """How each site's mapping workbooks translate the same answers, and whether all agree."""
    rows = ops.clean_text(sheet_rows(_workbooks(spark, folder, "file_name"), MAPPING_SHEET, columns=MAPPING_HEADERS))
    return mapping_agreement(rows)


def tag_form(spark: SparkSession, folder: str) -> DataFrame:
    """The form code in each workbook file name."""
    files = _variables(spark, folder).select("file").distinct()
    return files.select("file", tag_form_col(F.col("file"), FORM_CODES).alias("form_code"))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL stating what each job returns, over the Parquet tables registered
# as views under their names. Tests compare each job with its SQL.

# The flat rule table, one row per value pair, as a chain of CTEs ending in ``flat``.
RULE_TABLE_CTE = """
classes AS (
  SELECT file, 'direct' AS rule_class, direct_mappings AS rules FROM rule_documents
  UNION ALL SELECT file, 'conditional', conditional_consistency FROM rule_documents
  UNION ALL SELECT file, 'structured', structured_transformations FROM rule_documents
  UNION ALL SELECT file, 'high', high_complexity FROM rule_documents
),
rules AS (
  SELECT file, rule_class, CAST(generate_subscripts(rules, 1) AS BIGINT) AS rule_pos, unnest(rules) AS r FROM classes
),
entries AS (
  SELECT file, rule_class, rule_pos, r.source_variable AS source, r.target_variable AS target,
         unnest(CASE WHEN len(r.entries) > 0 THEN range(1, len(r.entries) + 1) ELSE [NULL] END) AS entry_pos, r
  FROM rules
),
pairs AS (
  SELECT file, rule_class, rule_pos, source, target, entry_pos, r.entries[entry_pos] AS e FROM entries
),
unnested AS (
  SELECT file, rule_class, rule_pos, source, target, entry_pos, e.mapping_type AS kind,
         unnest(CASE WHEN len(e.mappings) > 0 THEN range(1, len(e.mappings) + 1) ELSE [NULL] END) AS pair_pos, e
  FROM pairs
),
flat AS (
  SELECT file, rule_class, rule_pos, source, target, entry_pos, pair_pos, kind,
         nullif(e.mappings[pair_pos].source_value, 'NaN') AS source_value,
         nullif(e.mappings[pair_pos].target_value, 'NaN') AS target_value,
         nullif(e.mappings[pair_pos].reversible, 'NaN') AS reversible,
         nullif(e.mappings[pair_pos].note, 'NaN') AS note
  FROM unnested
)
"""

READ_RULES_SQL = f"WITH {RULE_TABLE_CTE} SELECT * FROM flat"

EXPORT_RULE_FILES_SQL = f"""
WITH {RULE_TABLE_CTE}
SELECT file, CASE rule_class WHEN 'direct' THEN 'Direct_Mappings' WHEN 'conditional' THEN 'Conditional_Consistency'
                             WHEN 'structured' THEN 'Structured_Transformations' ELSE 'High_Complexity' END AS class_list,
       * EXCLUDE (file, rule_class)
FROM flat
"""

REVERSE_RULES_SQL = f"""
WITH {RULE_TABLE_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file, rule_class, rule_pos, source_value ORDER BY entry_pos DESC, pair_pos DESC) AS n
  FROM flat WHERE starts_with(kind, 'Response LEVELS')
),
reversible AS (
  SELECT * FROM ranked
  WHERE n = 1 AND ranked.reversible = 'Yes' AND NOT contains(source_value, 'grep(')
    AND source_value NOT IN ('', 'NA', '<NA>', 'None', 'NULL', 'null', 'nan', 'NaN')
    AND target_value NOT IN ('', 'NA', '<NA>', 'None', 'NULL', 'null', 'nan', 'NaN')
)
SELECT file, rule_class, rule_pos, min(target) AS from_variable, min(source) AS to_variable, target_value AS from_value,
       CASE WHEN count(*) = 1 AND NOT bool_or(contains(source_value, '|')) THEN min(source_value) END AS to_value,
       count(*) > 1 OR bool_or(contains(source_value, '|')) AS ambiguous
FROM reversible GROUP BY file, rule_class, rule_pos, target_value
"""

WRITE_RULES_SQL = "SELECT * FROM rule_documents"

RESOLVE_ALIASES_SQL = f"""
WITH {RULE_TABLE_CTE},
r AS (SELECT DISTINCT file, rule_class, rule_pos, lower(source) AS s, lower(target) AS target FROM flat),
a AS (
  SELECT *, regexp_full_match(s, '(ptid|formver|adcid|visitnum|initials)__(a1|a2|a3|a4|a5|b1|b4|b5|b6|b7|b8|b9|c2|d1|d2)')
            AS hit
  FROM r
)
SELECT file, rule_class, rule_pos,
       CASE WHEN hit THEN CASE split_part(s, '__', 1)
              WHEN 'ptid' THEN 'adc_sub_id' WHEN 'formver' THEN 'form_ver_num' WHEN 'adcid' THEN 'adc_cntr_id'
              WHEN 'visitnum' THEN split_part(s, '__', 2) || '_visit_day'
              ELSE split_part(s, '__', 2) || '_ex_ini' END
            ELSE s END AS source,
       target, coalesce(hit, false) AS aliased
FROM a
"""

TAG_ENTRIES_SQL = f"""
WITH {RULE_TABLE_CTE}
SELECT DISTINCT file, rule_class, rule_pos, entry_pos, kind,
       CASE WHEN starts_with(kind, 'Response LEVELS') THEN 'level'
            WHEN kind = 'Conformity' THEN 'conformity'
            WHEN kind = 'Structured mapping' AND rule_class <> 'direct' THEN 'structured'
            ELSE 'inert' END AS tag
FROM flat WHERE entry_pos IS NOT NULL
"""

LEVEL_MAPS_SQL = f"""
WITH {RULE_TABLE_CTE},
keyed AS (
  SELECT file, rule_class, rule_pos, source_value,
         first_value(target_value) OVER (
           PARTITION BY file, rule_class, rule_pos, source_value ORDER BY entry_pos DESC, pair_pos DESC) AS target_value,
         min(entry_pos * 1000000 + pair_pos) OVER (PARTITION BY file, rule_class, rule_pos, source_value) AS first_pos
  FROM flat WHERE starts_with(kind, 'Response LEVELS')
),
d AS (SELECT DISTINCT * FROM keyed)
SELECT file, rule_class, rule_pos,
       row_number() OVER (PARTITION BY file, rule_class, rule_pos ORDER BY first_pos) AS key_pos,
       source_value, target_value
FROM d
"""

DOMAINS_MATCH_SQL = f"""
WITH {RULE_TABLE_CTE}
SELECT file, rule_class, rule_pos,
       coalesce(list_sort(list_distinct(list(
         CASE WHEN contains(source_value, '|') THEN trim(split_part(source_value, '|', 1))
              WHEN contains(source_value, 'Any') THEN rtrim(source_value, '.')
              ELSE source_value END))), []) = coalesce(list_sort(list_distinct(list(target_value))), []) AS matches
FROM flat WHERE kind = 'Conformity'
GROUP BY file, rule_class, rule_pos
"""

ORDER_RULES_SQL = f"""
WITH {RULE_TABLE_CTE},
r AS (SELECT DISTINCT file, rule_class, rule_pos, source, target FROM flat)
SELECT *, row_number() OVER (
  ORDER BY file, CASE rule_class WHEN 'direct' THEN 1 WHEN 'conditional' THEN 2 WHEN 'structured' THEN 3 ELSE 4 END,
           rule_pos) AS precedence
FROM r
"""


def _clean_sql(c: str) -> str:
    ws = r"[\s\x0B\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
    return f"regexp_replace(replace({c}, '_x000D_', ''), '^{ws}+|{ws}+$', '', 'g')"


_MAPPING_TEXT = (
    "file", "sheet", "source_element", "target_element", "mapping_type", "source_value", "target_value",
    "reversible", "notes", "special_mapping", "conformity_change", "data_type_change", "change_in_form",
)

CLEAN_TEXT_SQL = (
    "SELECT "
    + ", ".join(
        ("row_pos" if c == "row_pos" else f"{_clean_sql(c)} AS {c}")
        for c in ("file", "sheet", "row_pos") + _MAPPING_TEXT[2:]
    )
    + " FROM mapping_rows"
)

NORMALIZE_RULE_VALUES_SQL = """
SELECT file, row_pos, source_value,
       CASE WHEN target_value = '<BLANK>' THEN '' ELSE target_value END AS target_value,
       coalesce(reversible, 'NA') AS reversible, coalesce(notes, 'NA') AS notes
FROM mapping_rows
"""

_CLASSES = """
SELECT file, target_element,
  CASE WHEN bool_and(coalesce(ends_with(source_element, 'X') AND ends_with(target_element, 'X'), false))
            AND bool_and(coalesce(data_type_change = 'No', false)) THEN 'direct'
       WHEN bool_or(coalesce(special_mapping IN ('Structured', 'Merging', 'Merging; Calculated field'), false)) THEN 'structured'
       WHEN bool_or(coalesce(special_mapping = 'Calculated field', false)) THEN 'conditional'
       WHEN bool_and(special_mapping IS NULL)
            AND bool_or(coalesce(conformity_change = 'Yes' OR data_type_change = 'Yes' OR change_in_form = 'Yes', false))
            THEN 'conditional'
       WHEN bool_and(special_mapping IS NULL) AND arg_min(coalesce(source_element = target_element, false), row_pos) THEN 'direct'
       WHEN bool_and(special_mapping IS NULL) THEN 'conditional'
       ELSE 'high' END AS class
FROM mapping_rows WHERE target_element IS NOT NULL
GROUP BY file, target_element
"""

CLASSIFY_TARGETS_SQL = _CLASSES

ATTACH_CLASS_SQL = f"""
WITH c AS ({_CLASSES})
SELECT m.file, m.row_pos, m.target_element, c.class
FROM mapping_rows m LEFT JOIN c ON m.file = c.file AND m.target_element = c.target_element
"""

ATTACH_DICTIONARY_SQL = """
SELECT m.*, t.form, t.field_label, t.response_levels, t.response_labels
FROM mapping_rows m JOIN target_fields t ON m.file = t.file AND m.target_element = t.variable
"""

TAG_FORM_SQL = """
SELECT DISTINCT file,
  CASE WHEN contains(file, 'D1a_D1b') THEN 'D1a_D1b' WHEN contains(file, 'A5_D2') THEN 'A5_D2'
       WHEN contains(file, 'A1') THEN 'A1' WHEN contains(file, 'A2') THEN 'A2' WHEN contains(file, 'A3') THEN 'A3'
       WHEN contains(file, 'A4') THEN 'A4' WHEN contains(file, 'B1') THEN 'B1' WHEN contains(file, 'B4') THEN 'B4'
       WHEN contains(file, 'B5') THEN 'B5' WHEN contains(file, 'B6') THEN 'B6' WHEN contains(file, 'B7') THEN 'B7'
       WHEN contains(file, 'B8') THEN 'B8' WHEN contains(file, 'B9') THEN 'B9' WHEN contains(file, 'C2') THEN 'C2'
  END AS form_code
FROM target_fields
"""

OUTDATED_RULE_CODES_SQL = f"""
WITH maps AS ({LEVEL_MAPS_SQL}),
copies AS ({DOMAINS_MATCH_SQL}),
names AS (SELECT DISTINCT file, rule_class, rule_pos, target FROM ({RESOLVE_ALIASES_SQL})),
written AS (
  SELECT DISTINCT file, rule_class, rule_pos, replace(target, '###', CAST(slot AS VARCHAR)) AS name, target_value
  FROM maps JOIN names USING (file, rule_class, rule_pos), range(1, 21) AS slots(slot)
  WHERE (slot = 1 OR contains(target, '###')) AND (slot <= 15 OR starts_with(target, 'sib'))
    AND target_value NOT IN ('', 'NA', '<NA>', 'None', 'NULL', 'null', 'nan', 'NaN')
    AND (file, rule_class, rule_pos) NOT IN (SELECT (file, rule_class, rule_pos) FROM copies WHERE matches)
),
latest AS (
  SELECT project_id, variable_field_name AS variable, lower(variable_field_name) AS name, field_type,
         CASE WHEN field_type = 'yesno' THEN '1, Yes | 0, No' ELSE nullif(choices, '') END AS choices
  FROM dictionary_rows
  QUALIFY release = max(release) OVER (PARTITION BY project_id) AND count(*) OVER (PARTITION BY project_id, release, lower(variable_field_name)) = 1
),
offered AS (
  SELECT *, list_transform(string_split(choices, '|'),
    lambda c: regexp_replace(string_split(regexp_replace(c, '^\\s+|\\s+$', '', 'g'), ', ')[1], '^\\s+|\\s+$', '', 'g')) AS codes
  FROM latest WHERE field_type IN ('radio', 'dropdown', 'checkbox', 'yesno') AND choices IS NOT NULL
)
SELECT project_id, file, rule_class, rule_pos, variable, target_value, array_to_string(codes, ' | ') AS levels
FROM offered JOIN written USING (name) WHERE NOT list_contains(codes, target_value)
"""
