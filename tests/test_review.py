"""Reviews of migrations on hand-made visits and rules."""

from __future__ import annotations

from dataclasses import replace

import pytest
from formshift.plans.review import dropped_columns, migration_changes, refused_answers, response_codes
from formshift.profile import study_profile
from formshift.sources import RULE_DOCUMENT_SCHEMA, flatten_rule_documents

VISITS = "record_id long, received_at string, SEX double, RACE long, NOTE string, SIB1PDX double, LEFT double, Gate long"


def rules(spark, **targets):
    """Rules that copy a column or, given a dictionary, translate its codes."""
    listed = []
    for target, (source, codes) in targets.items():
        pairs = [{"source_value": k, "target_value": v} for k, v in codes.items()]
        entries = [{"mapping_type": "Response LEVELS", "mappings": pairs}] if codes else []
        listed.append({"source_variable": source, "target_variable": target, "entries": entries})
    return flatten_rule_documents(spark.createDataFrame([("a.json", None, listed, [], [], [])], RULE_DOCUMENT_SCHEMA))


@pytest.fixture(scope="module")
def visits(spark):
    """Made-up visits; two are submissions of one record."""
    return spark.createDataFrame([
        (1, "a", 1.0, 5, "x", None, float("nan"), None),
        (1, "b", 2.0, 5, "NA", 3.0, 4.0, None),
        (2, "a", None, 7, "", None, 9.0, None),
    ], VISITS)


def test_changed_values_are_counted_by_target(spark, visits):
    current = rules(spark, birthsex=("SEX", {"1": "1", "2": "2"}), race=("RACE", {}), only_now=("NOTE", {}))
    proposed = rules(spark, birthsex=("SEX", {"1": "1", "2": "8"}), race=("RACE", {}), sex=("RACE", {}))
    order = ["birthsex", "race", "only_now", "sex"]
    rows = migration_changes(visits, current, proposed, order, study_profile()).collect()
    assert {tuple(r) for r in rows} == {
        ("birthsex", "2", "8", 1, 1), ("only_now", "x", None, 1, 1), ("sex", None, "5", 2, 1), ("sex", None, "7", 1, 2),
        ("only_now", "", None, 1, 2),
    }
    assert migration_changes(visits, current, current, order, study_profile()).collect() == []


def test_targets_with_equal_rules_are_not_computed(spark, visits, tmp_path):
    visits.write.parquet(str(tmp_path / "visits"))
    current = rules(spark, birthsex=("SEX", {"1": "1"}), race=("RACE", {"5": "5"}))
    proposed = rules(spark, birthsex=("SEX", {"1": "8"}), race=("RACE", {"5": "5"}))
    changes = migration_changes(spark.read.parquet(str(tmp_path / "visits")), current, proposed, ["birthsex", "race"], study_profile())
    read = changes._jdf.queryExecution().executedPlan().toString().partition("ReadSchema")[2]
    assert "SEX" in read and "RACE" not in read
    assert [tuple(r) for r in changes.collect()] == [("birthsex", "1", "8", 1, 1)]


def test_equal_rules_may_be_cleared_by_different_triggers(spark, visits):
    profile = replace(study_profile(), cascades={"trigger": ("race",)}, defaults={})
    current = rules(spark, trigger=("SEX", {"1": "1"}), race=("RACE", {}))
    proposed = rules(spark, trigger=("SEX", {"2": "1"}), race=("RACE", {}))
    changes = migration_changes(visits, current, proposed, ["race"], profile)
    assert {tuple(r) for r in changes.collect()} == {("race", "5", None, 1, 1), ("race", None, "5", 1, 1)}


def test_dropped_columns_count_records_with_answers(spark, visits):
    # The slot rule reads SIB1PDX, and the rule for an age at an event reads its gate.
    table = rules(spark, birthsex=("sex", {}), sib=("SIB###PDX", {}), pdage=("race", {}))
    got = dropped_columns(visits, table, study_profile(), ignored=["received_at"])
    assert {tuple(r) for r in got.collect()} == {("note", 1), ("left", 2), ("gate", 0)}


def test_refused_answers(spark):
    # Made-up variable sheets: a list of codes, a free field, a calculation, and a second sheet's codes.
    sheets = spark.createDataFrame(
        [("SEX ", "1 | 2 | 9"), ("NOTE", None), ("AGE", "datediff([a], [b])"), ("sex", "x1"), (None, "1")], "variable string, response_levels string"
    )
    codes = response_codes(sheets)
    assert codes == {"sex": ("1", "2", "9", "x1")}
    answers = spark.createDataFrame([(v, "free", "200") for v in ("1", "001", "9.0", "x1", None, " ", "3", "10", "1x")], "sex string, note string, age string")
    refused = {r["sex"]: [tuple(x) for x in r["refused"]] for r in refused_answers(answers, codes).collect()}
    assert {k for k, found in refused.items() if found} == {"3", "10", "1x"}
    assert refused["3"] == [("sex", "3", "1 | 2 | 9 | x1")]
