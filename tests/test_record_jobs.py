import pytest

from formshift.jobs import records as J
from tests.compare import assert_same

CASES = [
    ("read_records", J.read_records, J.READ_RECORDS_SQL),
    ("normalize_names", J.normalize_names, J.NORMALIZE_NAMES_SQL),
    ("cascade_nulls", J.cascade_nulls, J.CASCADE_NULLS_SQL),
    ("fill_defaults", J.fill_defaults, J.FILL_DEFAULTS_SQL),
    ("copy_column", J.copy_column, J.COPY_COLUMN_SQL),
    ("coalesce_sources", J.coalesce_sources, J.COALESCE_SOURCES_SQL),
    ("guarded_fallback", J.guarded_fallback, J.GUARDED_FALLBACK_SQL),
    ("override_by_origin", J.override_by_origin, J.OVERRIDE_BY_ORIGIN_SQL),
    ("recode_fill", J.recode_fill, J.RECODE_FILL_SQL),
    ("recode_overwrite", J.recode_overwrite, J.RECODE_OVERWRITE_SQL),
    ("recode_set", J.recode_set, J.RECODE_SET_SQL),
    ("recode_keywords", J.recode_keywords, J.RECODE_KEYWORDS_SQL),
    ("keep_unmapped", J.keep_unmapped, J.KEEP_UNMAPPED_SQL),
    ("decision_table", J.decision_table, J.DECISION_TABLE_SQL),
    ("match_columns", J.match_columns, J.MATCH_COLUMNS_SQL),
    ("derive_gated", J.derive_gated, J.DERIVE_GATED_SQL),
    ("concat_date", J.concat_date, J.CONCAT_DATE_SQL),
    ("form_date_fallback", J.form_date_fallback, J.FORM_DATE_FALLBACK_SQL),
    ("row_max", J.row_max, J.ROW_MAX_SQL),
    ("map_repeating", J.map_repeating, J.MAP_REPEATING_SQL),
    ("zero_pad", J.zero_pad, J.ZERO_PAD_SQL),
    ("finite_or_null", J.finite_or_null, J.FINITE_OR_NULL_SQL),
    ("normalize_missing", J.normalize_missing, J.NORMALIZE_MISSING_SQL),
    ("narrow_integral", J.narrow_integral, J.NARROW_INTEGRAL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_record_job_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)
