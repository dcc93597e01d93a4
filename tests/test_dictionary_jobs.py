import pytest

from formshift.jobs import dictionary as J
from tests.compare import assert_same

CASES = [
    ("read_dictionary", J.read_dictionary, J.READ_DICTIONARY_SQL),
    ("read_name_list", J.read_name_list, J.READ_NAME_LIST_SQL),
    ("default_choices", J.default_choices, J.DEFAULT_CHOICES_SQL),
    ("split_choices", J.split_choices, J.SPLIT_CHOICES_SQL),
    ("filter_curated", J.filter_curated, J.FILTER_CURATED_SQL),
    ("add_position", J.add_position, J.ADD_POSITION_SQL),
    ("drop_header_variables", J.drop_header_variables, J.DROP_HEADER_VARIABLES_SQL),
    ("reconcile_columns", J.reconcile_columns, J.RECONCILE_COLUMNS_SQL),
    ("match_keys", J.match_keys, J.MATCH_KEYS_SQL),
    ("unmatched_entries", J.unmatched_entries, J.UNMATCHED_ENTRIES_SQL),
    ("diff_status", J.diff_status, J.DIFF_STATUS_SQL),
    ("field_differs", J.field_differs, J.FIELD_DIFFERS_SQL),
    ("field_differences", J.field_differences, J.FIELD_DIFFERENCES_SQL),
    ("changed_entries", J.changed_entries, J.CHANGED_ENTRIES_SQL),
    ("stack_entries", J.stack_entries, J.STACK_ENTRIES_SQL),
    ("audit_drift_status", J.audit_drift_status, J.AUDIT_DRIFT_STATUS_SQL),
    ("audit_drift_differences", J.audit_drift_differences, J.AUDIT_DRIFT_DIFFERENCES_SQL),
    ("repeated_dictionary_keys", J.repeated_dictionary_keys, J.REPEATED_DICTIONARY_KEYS_SQL),
    ("dictionary_history", J.dictionary_history, J.DICTIONARY_HISTORY_SQL),
    ("release_summary", J.release_summary, J.RELEASE_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_dictionary_job_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)
