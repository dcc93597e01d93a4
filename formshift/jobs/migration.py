"""Migration jobs: whole rule sets, the core rules, submissions and streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formshift.operators.rules import build_rule_documents, resolve_aliases
from formshift.operators.records import fill_rates
from formshift.operators.visits import VisitStore, latest_submissions, submission_changes
from formshift.plans import migrate as M
from formshift.plans.codes import unmapped_codes as find_unmapped_codes
from formshift.plans.core import CORE_OUTPUT, core_rule_table, migrate_core
from formshift.plans.review import dropped_columns, migration_changes, refused_answers, response_codes
from formshift.profile import REPEATING_GROUPS, study_profile
from formshift.session import new_run_path, open_folders
from formshift.sources import flatten_rule_documents, load_table, names_from_table, read_records_text, write_records
from formshift.streaming import migrate_stream, upsert_stream

KEEP = ("record_id", "received_at")


def _visits(spark, folder):
    return load_table(spark, folder, "visit_forms")


def _rule_table(spark, folder):
    return flatten_rule_documents(load_table(spark, folder, "rule_documents"))


def output_order(spark: SparkSession, folder: str) -> list:
    """Output column names (lower-case) in list order; a list of names is schema metadata."""
    names = names_from_table(load_table(spark, folder, "name_lists").where(F.col("list_name") == "output_order"))
    # A name decides about one output column however often it is listed.
    rows = names.groupBy("name").agg(F.min("line_no").alias("line_no")).collect()
    return [r["name"] for r in sorted(rows, key=lambda r: r["line_no"])]


def apply_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule document applied to every visit record, in precedence order."""
    profile = study_profile()
    prepared = M.prepare_records(_visits(spark, folder), profile)
    return M.apply_rules(prepared, _rule_table(spark, folder), profile, keep=KEEP)


def migrate_visits(spark: SparkSession, folder: str) -> DataFrame:
    """The full migration to the target form set, written as CSV and read back as text."""
    out = M.migrate(_visits(spark, folder), _rule_table(spark, folder), output_order(spark, folder), keep=KEEP)
    path = new_run_path(spark, "migrated_visits")
    write_records(out, path)
    return read_records_text(spark, path, out.columns)


def unmapped_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Answer codes in the visit records that a rule's code map doesn't cover."""
    return find_unmapped_codes(_visits(spark, folder), _rule_table(spark, folder), study_profile())


def migrate_visits_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The target columns that the rule documents produce, in output order. They
    follow from the rules and the records' column names; no record is read."""
    out = M.migrate(_visits(spark, folder), _rule_table(spark, folder), output_order(spark, folder))
    return spark.createDataFrame([(c, i) for i, c in enumerate(out.columns, 1)], "column string, position long")


def dropped_source_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Record columns that no rule reads, with the number of records whose answers
    the migration therefore drops."""
    return dropped_columns(
        _visits(spark, folder), _rule_table(spark, folder), study_profile(), ignored=("source_file", "received_at")
    )


def compare_migrations(spark: SparkSession, folder: str) -> DataFrame:
    """Which migrated values would change if rules built from the mapping sheets
    replaced the stored rule documents."""
    sheets = (load_table(spark, folder, name) for name in ("mapping_rows", "target_fields"))
    rebuilt = flatten_rule_documents(build_rule_documents(*sheets))
    return migration_changes(
        _visits(spark, folder), _rule_table(spark, folder), rebuilt, output_order(spark, folder), study_profile()
    )


def validate_migrated_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Answers of migrated visits that the target form set would refuse.

    All visits are written in one pass, those with a refused answer apart from the
    rest; each such answer is returned with the codes that its variable offers.
    """
    out = M.migrate(_visits(spark, folder), _rule_table(spark, folder), output_order(spark, folder), keep=KEEP)
    checked = refused_answers(out, response_codes(load_table(spark, folder, "target_fields")))
    path = new_run_path(spark, "validated_visits")
    with open_folders(spark, 2):
        checked.withColumn("accepted", F.size("refused") == 0).write.partitionBy("accepted").parquet(path)
    visits = spark.read.schema(checked.schema.add("accepted", "boolean")).parquet(path)
    return visits.where("NOT accepted").select(*KEEP, F.inline("refused"))


def migrate_core_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visits under the three core rules."""
    return migrate_core(_visits(spark, folder))


def _upload_files(spark: SparkSession, folder: str) -> tuple[str, str]:
    """Where a stream finds the visit files, and their names: a table may be one
    file or a folder of parts, and a stream watches folders only."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/visit_forms.parquet")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return (path.toString(), "*.parquet") if files.getFileStatus(path).isDirectory() else (folder, "visit_forms.parquet")


def migrate_core_visits_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The core migration as a streaming query over the uploaded visit files.

    The stream appends to a Parquet table with a checkpoint, runs until the
    available files are done, and the table is returned.
    """
    schema = _visits(spark, folder).schema
    run = new_run_path(spark, "core_visits_stream")
    source, names = _upload_files(spark, folder)
    query = migrate_stream(
        spark,
        source,
        schema,
        core_rule_table(spark),
        sink_path=f"{run}/table",
        checkpoint_path=f"{run}/checkpoint",
        keep=KEEP,
        output=CORE_OUTPUT,
        glob=names,
    )
    query.awaitTermination()
    return spark.read.parquet(f"{run}/table").select(*KEEP, *CORE_OUTPUT)


def latest_visit_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """The latest submission of each visit record, written whole, shown by its key fields."""
    kept = latest_submissions(_visits(spark, folder))
    path = new_run_path(spark, "latest_visits")
    kept.write.parquet(path)
    return spark.read.parquet(path).select(
        "record_id", "source_file", "received_at", "ADC_SUB_ID", "ADC_CNTR_ID", "PACKET", "VISITMO", "VISITYR"
    )


def visit_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """What each corrected submission changed in its visit record, answer by answer."""
    return submission_changes(_visits(spark, folder), ignored=("source_file",))


def upload_periods(visits: DataFrame, periods: int = 4) -> list:
    """Cut the uploads' load times into ``periods`` equal stretches, each given as
    its first time and the first time after it (null for the last)."""
    first, last = visits.agg(F.min("received_at"), F.max("received_at")).first()
    if first is None:
        return []
    starts = [first + (last - first) * i / periods for i in range(periods)]
    return list(zip(starts, [*starts[1:], None], strict=True))


def upsert_migrated_visits(spark: SparkSession, folder: str) -> DataFrame:
    """One migrated row per visit record, merged upload batch by upload batch.

    Uploads arrive in stretches of load time; each is migrated under the core
    rules and merged into a store keyed by record id.
    """
    visits = _visits(spark, folder)
    migrated = migrate_core(visits)
    store = VisitStore(spark, new_run_path(spark, "migrated_store"))
    at = F.col("received_at")
    for start, end in upload_periods(visits):
        # A range of load times, which the Parquet scan can use to skip row groups.
        store.merge(migrated.where((at >= F.lit(start)) & ((at < F.lit(end)) if end else F.lit(True))))
    return store.read(migrated.schema).select(*KEEP, *CORE_OUTPUT)


def upsert_migrated_visits_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed store of migrated visits kept current by a stream of uploads:
    each micro-batch is migrated under the core rules and merged by record id."""
    visits = _visits(spark, folder)
    run = new_run_path(spark, "migrated_store_stream")
    store = VisitStore(spark, f"{run}/store")
    source, names = _upload_files(spark, folder)
    query = upsert_stream(
        spark, source, visits.schema, migrate_core, store, checkpoint_path=f"{run}/checkpoint", glob=names
    )
    query.awaitTermination()
    return store.read(migrate_core(visits).schema).select(*KEEP, *CORE_OUTPUT)


def migration_fill_rates(spark: SparkSession, folder: str) -> DataFrame:
    """For each centre and migrated target column: how many visits the centre
    has and how many of them the migration gave a value. A target that is
    empty everywhere points at a rule that never fires; one empty at a single
    centre points at data that centre sends differently."""
    out = M.migrate(_visits(spark, folder), _rule_table(spark, folder), output_order(spark, folder),
                    keep=("record_id", "adc_cntr_id"))
    return fill_rates(out.drop("record_id"), ["adc_cntr_id"])


def rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which rules can run: does every source column a rule names exist in the records?"""
    profile = study_profile()
    columns = [c.lower() for c in _visits(spark, folder).columns]
    rules = resolve_aliases(_rule_table(spark, folder), profile.aliases)
    cols = F.array(*[F.lit(c) for c in sorted(set(columns))])
    names = F.transform(F.split(F.col("source"), r"[|&]"), lambda n: F.regexp_replace(n, r"^\s+|\s+$", ""))
    return _coverage(rules, names, cols)


def _slot_count(name):
    out = F.lit(0)
    for group, n in sorted(REPEATING_GROUPS.items()):
        out = F.when(name.startswith(group), F.lit(n)).otherwise(out)
    return out


def _coverage(rules: DataFrame, names, cols) -> DataFrame:
    def present(n):
        k = _slot_count(n)
        any_slot = F.when(
            k > 0, F.exists(F.sequence(F.lit(1), k), lambda i: F.array_contains(cols, F.replace(n, F.lit("###"), i.cast("string"))))
        ).otherwise(F.lit(False))
        return F.when(n.contains("###"), any_slot).otherwise(F.array_contains(cols, n))

    return rules.select(
        "file",
        "rule_class",
        "rule_pos",
        "source",
        F.when(F.col("source").isNotNull(), F.size(names)).cast("long").alias("names"),
        F.coalesce(F.forall(names, present), F.lit(False)).alias("present"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL stating what each job returns, over the Parquet tables registered
# as views under their names. Tests compare each job with its SQL.

_CORE_COLUMNS = """
       CASE WHEN ADC_SUB_ID IN ('NA', '<NA>', 'None', 'NULL', 'null', 'nan', 'NaN') THEN NULL ELSE ADC_SUB_ID END
         AS ptid__a1,
       CASE SEX WHEN 1 THEN '1' WHEN 2 THEN '2' END AS birthsex,
       CASE WHEN PDYR = 9999 THEN '999'
            WHEN PD <> 0 AND PDYR IS NOT NULL AND BIRTHYR IS NOT NULL
            THEN CAST(CAST(trunc(PDYR - BIRTHYR) AS BIGINT) AS VARCHAR) END AS pdage
"""

MIGRATE_CORE_VISITS_SQL = f"SELECT record_id, received_at, {_CORE_COLUMNS} FROM visit_forms"

MIGRATE_CORE_VISITS_STREAM_SQL = MIGRATE_CORE_VISITS_SQL

LATEST_VISIT_SUBMISSIONS_SQL = """
SELECT record_id, source_file, received_at, ADC_SUB_ID, ADC_CNTR_ID, PACKET, VISITMO, VISITYR
FROM visit_forms
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC) = 1
"""

UPSERT_MIGRATED_VISITS_SQL = f"""
WITH latest AS (
  SELECT * FROM visit_forms QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC) = 1
)
SELECT record_id, received_at, {_CORE_COLUMNS} FROM latest
"""

ALIASED_RULES = """
WITH classes AS (
  SELECT file, 'direct' AS rule_class, direct_mappings AS rules FROM rule_documents
  UNION ALL SELECT file, 'conditional', conditional_consistency FROM rule_documents
  UNION ALL SELECT file, 'structured', structured_transformations FROM rule_documents
  UNION ALL SELECT file, 'high', high_complexity FROM rule_documents
),
rules AS (
  SELECT file, rule_class, generate_subscripts(rules, 1) AS rule_pos, unnest(rules) AS r FROM classes
),
named AS (
  SELECT file, rule_class, rule_pos, lower(r.source_variable) AS s FROM rules
),
aliased AS (
  SELECT file, rule_class, rule_pos,
         CASE WHEN regexp_full_match(s, '(ptid|formver|adcid|visitnum|initials)__(a1|a2|a3|a4|a5|b1|b4|b5|b6|b7|b8|b9|c2|d1|d2)')
              THEN CASE split_part(s, '__', 1)
                     WHEN 'ptid' THEN 'adc_sub_id' WHEN 'formver' THEN 'form_ver_num' WHEN 'adcid' THEN 'adc_cntr_id'
                     WHEN 'visitnum' THEN split_part(s, '__', 2) || '_visit_day'
                     ELSE split_part(s, '__', 2) || '_ex_ini' END
              ELSE s END AS source
  FROM named
)
"""

RULE_COVERAGE_SQL = ALIASED_RULES + """,
cols AS (SELECT list(lower(column_name)) AS c FROM information_schema.columns WHERE table_name = 'visit_forms'),
parts AS (
  SELECT a.*, cols.c AS c, list_transform(regexp_split_to_array(source, '[|&]'), lambda x: trim(x, E' \\t\\n\\r')) AS names FROM aliased a, cols
)
SELECT file, rule_class, CAST(rule_pos AS BIGINT) AS rule_pos, source, CAST(len(names) AS BIGINT) AS names,
       coalesce(list_bool_and(list_transform(names, lambda n:
         CASE WHEN contains(n, '###')
              THEN len(list_filter(range(1, CASE WHEN starts_with(n, 'sib') THEN 21 WHEN starts_with(n, 'kid') THEN 16 ELSE 1 END),
                                   lambda i: list_contains(c, replace(n, '###', CAST(i AS VARCHAR))))) > 0
              ELSE list_contains(c, n) END)), false) AS present
FROM parts
"""

# The streamed store ends the same as merging every upload once.
UPSERT_MIGRATED_VISITS_STREAM_SQL = UPSERT_MIGRATED_VISITS_SQL

DROPPED_SOURCE_COLUMNS_SQL = ALIASED_RULES + r""",
entries AS (SELECT unnest(r.entries) AS e FROM rules),
pairs AS (SELECT e.mapping_type AS kind, unnest(e.mappings) AS m FROM entries),
gates(target, gate) AS (
  VALUES ('hrtattage', 'cvhatt'), ('strokage', 'cbstroke'), ('pdage', 'pd'), ('lasttbi', 'tbi'),
         ('pdothrage', 'pdothr'), ('tiaage', 'cbtia')
),
texts AS (
  SELECT source AS t FROM aliased
  UNION ALL SELECT m.source_value FROM pairs WHERE kind = 'Structured mapping'
  UNION ALL SELECT m.target_value FROM pairs WHERE kind = 'Structured mapping'
  UNION ALL SELECT m.note FROM pairs WHERE contains(m.note, 'MAX(')
  UNION ALL SELECT gate FROM rules JOIN gates ON lower(r.target_variable) = target
),
words AS (SELECT DISTINCT unnest(regexp_extract_all(lower(t), '[\p{L}\p{N}_#]+')) AS w FROM texts),
mentioned AS (
  SELECT w FROM words
  UNION SELECT replace(w, '###', CAST(i AS VARCHAR)) FROM words, range(1, 21) AS slots(i)
  WHERE regexp_full_match(w, '(sib|kid)###(yob|agd|pdx|ago|moe)')
),
texts_of AS (SELECT record_id, CAST(COLUMNS(* EXCLUDE (record_id, source_file, received_at)) AS VARCHAR) FROM visit_forms),
answers AS (UNPIVOT texts_of ON COLUMNS(* EXCLUDE record_id) INTO NAME c VALUE v),
counted AS (
  SELECT lower(c) AS c, count(DISTINCT record_id) AS n FROM answers
  WHERE v NOT IN ('', 'NA', '<NA>', 'None', 'NULL', 'null', 'nan', 'NaN', 'inf', '-inf') GROUP BY 1
)
SELECT lower(column_name) AS "column", coalesce(n, 0) AS records
FROM information_schema.columns LEFT JOIN counted ON c = lower(column_name)
WHERE table_name = 'visit_forms' AND lower(column_name) NOT IN ('record_id', 'source_file', 'received_at')
  AND lower(column_name) NOT IN (SELECT w FROM mentioned)
"""

_TEXT_ANSWERS = "'ADC_SUB_ID', 'PACKET', 'A1_EX_INI', 'A1_FORM_DT', 'B1_FORM_DT', 'D2_FORM_DT', 'HISPORX', 'ZIP'"

VISIT_CORRECTIONS_SQL = f"""
WITH submissions AS (
  SELECT * FROM visit_forms QUALIFY row_number() OVER (PARTITION BY record_id, received_at) = 1
),
corrected AS (SELECT * FROM submissions QUALIFY count(*) OVER (PARTITION BY record_id) > 1),
texts AS (SELECT record_id, received_at, CAST(COLUMNS(* EXCLUDE (record_id, received_at, source_file)) AS VARCHAR) FROM corrected),
answers AS (FROM texts UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (record_id, received_at))))),
steps AS (
  SELECT *, lag(received_at) OVER w AS previous_at, lag(v) OVER w AS old
  FROM answers WINDOW w AS (PARTITION BY record_id, c ORDER BY received_at)
)
SELECT record_id, received_at, previous_at, lower(c) AS "column",
       CASE WHEN c IN ({_TEXT_ANSWERS}) THEN old END AS old_text, CASE WHEN c IN ({_TEXT_ANSWERS}) THEN v END AS new_text,
       CASE WHEN c NOT IN ({_TEXT_ANSWERS}) THEN CAST(old AS DOUBLE) END AS old_number,
       CASE WHEN c NOT IN ({_TEXT_ANSWERS}) THEN CAST(v AS DOUBLE) END AS new_number
FROM steps WHERE previous_at IS NOT NULL AND v IS DISTINCT FROM old
"""
