import pytest

from formshift.jobs import rules as J
from tests.compare import assert_same

CASES = [
    ("outdated_rule_codes", J.outdated_rule_codes, J.OUTDATED_RULE_CODES_SQL),
    ("read_rules", J.read_rules, J.READ_RULES_SQL),
    ("write_rules", J.write_rules, J.WRITE_RULES_SQL),
    ("resolve_aliases", J.resolve_aliases, J.RESOLVE_ALIASES_SQL),
    ("tag_entries", J.tag_entries, J.TAG_ENTRIES_SQL),
    ("level_maps", J.level_maps, J.LEVEL_MAPS_SQL),
    ("domains_match", J.domains_match, J.DOMAINS_MATCH_SQL),
    ("order_rules", J.order_rules, J.ORDER_RULES_SQL),
    ("clean_text", J.clean_text, J.CLEAN_TEXT_SQL),
    ("normalize_rule_values", J.normalize_rule_values, J.NORMALIZE_RULE_VALUES_SQL),
    ("classify_targets", J.classify_targets, J.CLASSIFY_TARGETS_SQL),
    ("attach_class", J.attach_class, J.ATTACH_CLASS_SQL),
    ("attach_dictionary", J.attach_dictionary, J.ATTACH_DICTIONARY_SQL),
    ("tag_form", J.tag_form, J.TAG_FORM_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rule_job_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)
