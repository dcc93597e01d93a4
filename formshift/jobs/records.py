"""Jobs over the uploaded visit records, one record-level operator each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formshift.functions.values import ident
from formshift.jobs.migration import output_order
from formshift.operators import records as ops
from formshift.operators import recode as R
from formshift.plans.migrate import cascade_nulls as cascade, fill_defaults as defaults
from formshift.plans.migrate import prepare_records, select_ordered as ordered
from formshift.profile import REPEATING_GROUPS, study_profile
from formshift.session import new_run_path
from formshift.sources import load_table, read_records_text, records_from_table, write_records as write_csv

KEEP = ("record_id", "received_at")
SHOWN = (
    "record_id", "source_file", "received_at", "adc_sub_id", "adc_cntr_id", "form_ver_num", "packet",
    "a1_ex_ini", "a1_form_dt", "b1_form_dt", "d2_form_dt", "visitmo", "visityr", "sex", "hisporx", "zip", "weight",
)


def visits(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "visit_forms")


def prepared(spark: SparkSession, folder: str) -> DataFrame:
    """Visit records ready for rules (lower-case names, missing texts null,
    NaN and infinities null, diagnosis codes padded)."""
    return prepare_records(visits(spark, folder), study_profile())


def _src(df: DataFrame, name: str) -> R.Source:
    return R.Source.of(name, df.schema[name].dataType)


def _show(df: DataFrame, **targets) -> DataFrame:
    """The key columns and each target expression under its name."""
    return df.selectExpr(*KEEP, *[f"{e} AS {ident(name)}" for name, e in targets.items()])


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records as uploaded: lower-case names; empty and NA texts are null."""
    return records_from_table(visits(spark, folder)).select(*SHOWN)


def write_records(spark: SparkSession, folder: str) -> DataFrame:
    """Export records as UTF-8 CSV (NA for null, values untrimmed) and read the file back as text."""
    df = ops.normalize_names(visits(spark, folder))
    path = new_run_path(spark, "records_csv")
    write_csv(df, path)
    return read_records_text(spark, path, df.columns).select(*SHOWN)


def normalize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every column name lower-cased, values unchanged."""
    return ops.normalize_names(visits(spark, folder)).select(
        "record_id", "source_file", "received_at", "adc_sub_id", "adc_cntr_id", "form_ver_num", "packet",
        "visitmo", "sex", "sib1pdx", "kid15moe", "cdommem", "mci",
    )


def select_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """The record columns named in the output-order list, in list order."""
    order = output_order(spark, folder)
    return ordered(ops.normalize_names(visits(spark, folder)), order, keep=KEEP)


def cascade_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Clear each sibling and child slot's onset age and evaluation method where
    its diagnosis is missing; the cleared table is written, and shown per slot."""
    df = ops.normalize_names(visits(spark, folder))
    rules = {f"{g}{i}pdx": (f"{g}{i}ago", f"{g}{i}moe") for g, n in REPEATING_GROUPS.items() for i in range(1, n + 1)}
    cleared = cascade(df, rules)
    path = new_run_path(spark, "cascaded_records")
    cleared.write.parquet(path)
    written = spark.read.parquet(path)
    return ops.repeating_slots(written, REPEATING_GROUPS, ("pdx", "ago", "moe"), keep=KEEP)


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Missing consistency answers become 0 where the column exists."""
    df = defaults(ops.normalize_names(visits(spark, folder)), study_profile().defaults)
    return df.select(*KEEP, "cdommem", "cdomattn", "mci")


def copy_column(spark: SparkSession, folder: str) -> DataFrame:
    """ZIP prefix copied as text, leading zeros kept."""
    df = prepared(spark, folder)
    return _show(df, zip=R.copy_column(_src(df, "zip")))


def coalesce_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Diabetes from its own column, else from the older diabetes question."""
    df = prepared(spark, folder)
    v = R.coalesce_sources(_src(df, "diabetes"), _src(df, "diabet"))
    return _show(df, diabetes=v.text())


def guarded_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Diabetes type, falling back to the older question unless that says 0."""
    df = prepared(spark, folder)
    v = R.guarded_fallback(_src(df, "diabtype"), _src(df, "diabet"), (0,))
    return _show(df, diabtype=v.text())


def override_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Diabetes after the fallback: 3 becomes 1 everywhere, 2 becomes 1 where the fallback supplied it."""
    df = prepared(spark, folder)
    a, b = _src(df, "diabetes"), _src(df, "diabet")
    cur = R.coalesce_sources(a, b).text()
    always, from_fallback = study_profile().fallback_override["diabetes"]
    return _show(df, diabetes_new=R.override_by_origin(cur, a, b, always, from_fallback))


def recode_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Primary language codes carried to the new predominant-language field."""
    df = prepared(spark, folder)
    levels = [(c, c) for c in ("1", "2", "3", "4", "5", "6", "8")]
    return _show(df, predomlan=R.recode_fill(_src(df, "primlang"), levels))


def recode_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """MCI with a missing answer coded 0 and 1 kept."""
    df = prepared(spark, folder)
    levels = [(None, "0"), ("1", "1")]
    return _show(df, mci_new=R.recode_overwrite(_src(df, "mci"), levels))


def recode_set(spark: SparkSession, folder: str) -> DataFrame:
    """Cancer history: active or remote (1, 2) become 1, not assessed (8) becomes 0."""
    df = prepared(spark, folder)
    levels = [("1 | 2", "1"), ("8", "0")]
    return _show(df, cancer_new=R.recode_set(_src(df, "cancer"), levels))


def recode_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Free-text Hispanic origin coded by keyword."""
    df = prepared(spark, folder)
    levels = [('grep("mexican or chicano", HISPORX)', "1"), ('grep("cuban", HISPORX)', "3")]
    return _show(df, ethhisothx=R.recode_keywords(_src(df, "hisporx"), levels))


def keep_unmapped(spark: SparkSession, folder: str) -> DataFrame:
    """Years of education with 99 (unknown) made missing, all else kept."""
    df = prepared(spark, folder)
    levels = [("99", None)]
    return _show(df, educ_new=R.keep_unmapped(_src(df, "educ"), levels))


def decision_table(spark: SparkSession, folder: str) -> DataFrame:
    """Cognitive-domain rule from memory and attention impairment."""
    df = prepared(spark, folder)
    rows = [("1 | 1", "1"), ("1 & NA", "8"), ("0 & 0", "0")]
    sources = [_src(df, "cdommem"), _src(df, "cdomattn")]
    return _show(df, cdomrule=R.decision_table(sources, rows))


def match_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Family history of neurological disease: mother or father affected."""
    df = prepared(spark, folder)
    sources = [_src(df, "momneur"), _src(df, "dadneur")]
    return _show(df, famneur=R.match_columns(sources, ["1", "1"], "|", "1"))


EVENT_AGES = (
    ("hrtattage", "hattyear", "cvhatt"),
    ("strokage", "strokyr", "cbstroke"),
    ("pdage", "pdyr", "pd"),
    ("lasttbi", "tbiyear", "tbi"),
    ("pdothrage", "pdothryr", "pdothr"),
    ("tiaage", "tia1yr", "cbtia"),
)


def derive_gated(spark: SparkSession, folder: str) -> DataFrame:
    """Ages at six events: event year minus birth year where the event is reported."""
    df = prepared(spark, folder)
    targets = {}
    for target, year, gate in EVENT_AGES:
        value = R.formula_sql(f"{year} – birthyr")
        targets[target] = R.derive_gated(value, _src(df, year), _src(df, gate))
    return _show(df, **targets)


def concat_date(spark: SparkSession, folder: str) -> DataFrame:
    """Visit date as month/day/year text."""
    df = prepared(spark, folder)
    parts = [_src(df, c) for c in ("visitmo", "visitday", "visityr")]
    return _show(df, frmdatea1=R.concat_date(parts))


def form_date_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Form B1 date: its day part is not a column, so the form's own date is used."""
    return R.form_date_fallback(prepared(spark, folder), ("visitmo", "visitday__b1", "visityr"), "frmdateb1", keep=KEEP)


def row_max(spark: SparkSession, folder: str) -> DataFrame:
    """Year of the latest cardiac or stroke event."""
    df = prepared(spark, folder)
    return _show(df, lastevent=R.row_max([_src(df, "hattyear"), _src(df, "strokyr")]))


def map_repeating(spark: SparkSession, folder: str) -> DataFrame:
    """Sibling diagnosis codes mapped to the new etiology codes, slot by slot;
    the target ends in ``tpr``, so unmapped codes become null."""
    # Padded diagnosis code -> etiology code.
    levels = [("040", "01"), ("050", "02"), ("070", "03"), ("080", "04"), ("100", "05")]
    return R.map_repeating(prepared(spark, folder), "sib###pdx", "sib###etpr", REPEATING_GROUPS["sib"], levels, strict=True, keep=KEEP)


def zero_pad(spark: SparkSession, folder: str) -> DataFrame:
    """Diagnosis codes printed as three-digit text."""
    cols = study_profile().padded
    df = ops.zero_pad(ops.finite_or_null(ops.normalize_names(visits(spark, folder))), cols)
    return df.select(*KEEP, *cols)


def finite_or_null(spark: SparkSession, folder: str) -> DataFrame:
    """Weight and height with NaN and infinities made missing."""
    return ops.finite_or_null(ops.normalize_names(visits(spark, folder))).select(*KEEP, "weight", "height")


def normalize_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Missing-value texts made null in every text column."""
    return ops.normalize_missing(ops.normalize_names(visits(spark, folder))).select(
        *KEEP, "source_file", "adc_sub_id", "packet", "a1_ex_ini", "a1_form_dt", "b1_form_dt", "d2_form_dt",
        "hisporx", "zip",
    )


def narrow_integral(spark: SparkSession, folder: str) -> DataFrame:
    """Which floating-point columns hold only whole numbers."""
    return ops.narrow_integral(ops.normalize_names(visits(spark, folder)))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL stating what each job returns, over the Parquet tables registered
# as views under their names. Tests compare each job with its SQL.

_TOKENS = "('NA', '<NA>', 'None', 'NULL', 'null', 'nan', 'NaN')"


def _no_token(c: str) -> str:
    return f"CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END"


def _int_text(c: str) -> str:
    return f"CAST(CAST({c} AS BIGINT) AS VARCHAR)"


def _pad(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR isnan({c}) THEN NULL ELSE printf('%03d', CAST(round_even({c}, 0) AS BIGINT)) END"


READ_RECORDS_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} IN ('', 'NA') THEN NULL ELSE {c} END AS {c}"
    if c in ("source_file", "adc_sub_id", "packet", "a1_ex_ini", "a1_form_dt", "b1_form_dt", "d2_form_dt", "hisporx", "zip")
    else c
    for c in SHOWN
) + " FROM visit_forms"

NORMALIZE_NAMES_SQL = """
SELECT record_id, source_file, received_at, ADC_SUB_ID AS adc_sub_id, ADC_CNTR_ID AS adc_cntr_id,
       FORM_VER_NUM AS form_ver_num, PACKET AS packet, VISITMO AS visitmo, SEX AS sex,
       SIB1PDX AS sib1pdx, KID15MOE AS kid15moe, CDOMMEM AS cdommem, MCI AS mci
FROM visit_forms
"""

CASCADE_NULLS_SQL = " UNION ALL ".join(
    f"SELECT record_id, received_at, '{g}{i}' AS slot, {g}{i}PDX AS pdx, "
    f"CASE WHEN {g}{i}PDX IS NULL THEN NULL ELSE {g}{i}AGO END AS ago, "
    f"CASE WHEN {g}{i}PDX IS NULL THEN NULL ELSE {g}{i}MOE END AS moe FROM visit_forms"
    for g, n in (("sib", 20), ("kid", 15))
    for i in range(1, n + 1)
)

FILL_DEFAULTS_SQL = """
SELECT record_id, received_at, coalesce(CDOMMEM, 0) AS cdommem, coalesce(CDOMATTN, 0) AS cdomattn,
       coalesce(MCI, 0) AS mci
FROM visit_forms
"""

COPY_COLUMN_SQL = f"SELECT record_id, received_at, {_no_token('ZIP')} AS zip FROM visit_forms"

COALESCE_SOURCES_SQL = f"SELECT record_id, received_at, {_int_text('coalesce(DIABETES, DIABET)')} AS diabetes FROM visit_forms"

GUARDED_FALLBACK_SQL = f"""
SELECT record_id, received_at,
       {_int_text('coalesce(DIABTYPE, CASE WHEN DIABET <> 0 THEN DIABET END)')} AS diabtype
FROM visit_forms
"""

OVERRIDE_BY_ORIGIN_SQL = f"""
SELECT record_id, received_at,
       CASE WHEN coalesce(DIABETES, DIABET) = 3 THEN '1'
            WHEN DIABETES IS NULL AND DIABET = 2 THEN '1'
            ELSE {_int_text('coalesce(DIABETES, DIABET)')} END AS diabetes_new
FROM visit_forms
"""

RECODE_FILL_SQL = f"""
SELECT record_id, received_at,
       CASE WHEN PRIMLANG IN (1, 2, 3, 4, 5, 6, 8) THEN {_int_text('PRIMLANG')} END AS predomlan
FROM visit_forms
"""

RECODE_OVERWRITE_SQL = """
SELECT record_id, received_at, CASE WHEN MCI IS NULL THEN '0' WHEN MCI = 1 THEN '1' END AS mci_new
FROM visit_forms
"""

RECODE_SET_SQL = """
SELECT record_id, received_at, CASE WHEN CANCER = 8 THEN '0' WHEN CANCER IN (1, 2) THEN '1' END AS cancer_new
FROM visit_forms
"""

RECODE_KEYWORDS_SQL = f"""
WITH t AS (SELECT record_id, received_at, lower({_no_token('HISPORX')}) AS h FROM visit_forms)
SELECT record_id, received_at,
       CASE WHEN contains(h, 'cuban') THEN '3'
            WHEN contains(h, 'mexican') OR contains(h, 'chicano') THEN '1' END AS ethhisothx
FROM t
"""

KEEP_UNMAPPED_SQL = f"""
SELECT record_id, received_at, CASE WHEN EDUC = 99 THEN NULL ELSE {_int_text('EDUC')} END AS educ_new
FROM visit_forms
"""

DECISION_TABLE_SQL = """
SELECT record_id, received_at,
       CASE WHEN CDOMMEM = 0 AND CDOMATTN = 0 THEN '0'
            WHEN CDOMMEM = 1 AND CDOMATTN IS NULL THEN '8'
            WHEN CDOMMEM = 1 OR CDOMATTN = 1 THEN '1' END AS cdomrule
FROM visit_forms
"""

MATCH_COLUMNS_SQL = """
SELECT record_id, received_at, CASE WHEN MOMNEUR = 1 OR DADNEUR = 1 THEN '1' END AS famneur
FROM visit_forms
"""


def _age(year: str, gate: str) -> str:
    return (
        f"CASE WHEN {year} = 9999 THEN '999' "
        f"WHEN {gate} <> 0 AND {year} IS NOT NULL AND BIRTHYR IS NOT NULL "
        f"THEN CAST(CAST(trunc({year} - BIRTHYR) AS BIGINT) AS VARCHAR) END"
    )


DERIVE_GATED_SQL = (
    "SELECT record_id, received_at, "
    + ", ".join(f"{_age(y.upper(), g.upper())} AS {t}" for t, y, g in EVENT_AGES)
    + " FROM visit_forms"
)

CONCAT_DATE_SQL = f"""
SELECT record_id, received_at,
       CAST(VISITMO AS VARCHAR) || '/' || {_int_text('VISITDAY')} || '/' || CAST(VISITYR AS VARCHAR) AS frmdatea1
FROM visit_forms
"""

FORM_DATE_FALLBACK_SQL = f"SELECT record_id, received_at, {_no_token('B1_FORM_DT')} AS frmdateb1 FROM visit_forms"

ROW_MAX_SQL = f"SELECT record_id, received_at, {_int_text('greatest(HATTYEAR, STROKYR)')} AS lastevent FROM visit_forms"

MAP_REPEATING_SQL = (
    "SELECT record_id, received_at, "
    + ", ".join(
        f"CASE {_pad(f'SIB{i}PDX')} WHEN '040' THEN '01' WHEN '050' THEN '02' WHEN '070' THEN '03' "
        f"WHEN '080' THEN '04' WHEN '100' THEN '05' END AS sib{i}etpr"
        for i in range(1, 21)
    )
    + " FROM visit_forms"
)

ZERO_PAD_SQL = (
    "SELECT record_id, received_at, "
    + ", ".join(
        f"{_pad(c.upper())} AS {c}"
        for c in ["momprdx", "dadprdx"] + [f"sib{i}pdx" for i in range(1, 21)] + [f"kid{i}pdx" for i in range(1, 16)]
    )
    + " FROM visit_forms"
)

FINITE_OR_NULL_SQL = """
SELECT record_id, received_at,
       CASE WHEN isnan(WEIGHT) OR isinf(WEIGHT) THEN NULL ELSE WEIGHT END AS weight,
       CASE WHEN isnan(HEIGHT) OR isinf(HEIGHT) THEN NULL ELSE HEIGHT END AS height
FROM visit_forms
"""

NORMALIZE_MISSING_SQL = (
    "SELECT record_id, received_at, "
    + ", ".join(
        f"{_no_token(c)} AS {c}"
        for c in ("source_file", "adc_sub_id", "packet", "a1_ex_ini", "a1_form_dt", "b1_form_dt", "d2_form_dt", "hisporx", "zip")
    )
    + " FROM visit_forms"
)

# Floating-point columns of the uploaded visit records: the single answers,
# then every slot of the sibling (20) and child (15) groups.
_FLOAT_COLUMNS = (
    "FORM_VER_NUM", "A1_VISIT_DAY", "VISITDAY", "BIRTHMO", "BIRTHYR", "HISPANIC", "HISPOR", "RACE", "PRIMLANG",
    "EDUC", "MARISTAT", "LIVSITUA", "RESIDENC", "HANDED", "WEIGHT", "HEIGHT", "CVHATT", "HATTYEAR", "CBSTROKE",
    "STROKYR", "PD", "PDYR", "TBI", "TBIYEAR", "PDOTHR", "PDOTHRYR", "CBTIA", "TIA1YR", "DIABETES", "DIABET",
    "DIABTYPE", "CANCER", "MOMNEUR", "MOMPRDX", "MOMAGEO", "DADNEUR", "DADPRDX", "DADAGEO", "CDOMMEM", "CDOMATTN",
    "MCI",
) + tuple(
    f"{g}{i}{stem}" for g, n in (("SIB", 20), ("KID", 15)) for i in range(1, n + 1) for stem in ("YOB", "AGD", "PDX", "AGO", "MOE")
)

NARROW_INTEGRAL_SQL = " UNION ALL ".join(
    f"SELECT '{c.lower()}' AS \"column\", CASE WHEN coalesce(bool_and(CASE WHEN isnan({c}) OR isinf({c}) THEN NULL "
    f"ELSE {c} = trunc({c}) AND {c} >= -9223372036854775808.0 AND {c} < 9223372036854775808.0 END), true) "
    f"THEN 'bigint' ELSE 'double' END AS type FROM visit_forms"
    for c in _FLOAT_COLUMNS
)
