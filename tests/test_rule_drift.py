"""Rule drift between stored and rebuilt rule tables, on hand-built rules."""

from formshift.jobs import rules as RJ
from formshift.operators.rules import rule_drift
from formshift.sources import flatten_rule_documents, load_table

SCHEMA = (
    "file string, rule_class string, rule_pos bigint, source string, target string, entry_pos bigint, "
    "pair_pos bigint, kind string, source_value string, target_value string, reversible string, note string"
)


def test_each_kind_of_drift(spark):
    stored = [
        ("f.json", "direct", 1, "A", "A4", 1, 1, "Conformity", "x", "x", "Yes", "NA"),
        ("f.json", "direct", 2, "B", "B4", 1, 1, "Response LEVELS", "1", "1", "Yes", "NA"),
        ("f.json", "conditional", 1, "C", "C4", 1, 1, "Response LEVELS", "1", "2", "Yes", None),
        ("f.json", "direct", 3, "OLD", "OLD4", 1, 1, "Conformity", "x", "x", "Yes", "NA"),
        ("f.json", "direct", 4, "EMPTY", "EMPTY4", None, None, None, None, None, None, None),
    ]
    built = [
        ("f.json", "direct", 1, "A", "A4", 1, 1, "Conformity", "x", "x", "Yes", "NA"),
        ("f.json", "conditional", 1, "B", "B4", 1, 1, "Response LEVELS", "1", "1", "Yes", "NA"),
        ("f.json", "conditional", 2, "C", "C4", 1, 1, "Response LEVELS", "1", "3", "Yes", None),
        ("f.json", "high", 1, "NEW", "NEW4", 1, 1, "Conformity", "x", "x", "Yes", "NA"),
        ("f.json", "direct", 5, "EMPTY", "EMPTY4", None, None, None, None, None, None, None),
    ]
    out = rule_drift(spark.createDataFrame(stored, SCHEMA), spark.createDataFrame(built, SCHEMA))
    got = {r["source"]: (r["status"], r["stored_pairs"], r["built_pairs"]) for r in out.collect()}
    assert got == {
        "A": ("Same", 1, 1),
        "B": ("class_changed", 1, 1),
        "C": ("pairs_changed", 1, 1),
        "OLD": ("stored_only", 1, None),
        "NEW": ("built_only", None, 1),
        "EMPTY": ("Same", 0, 0),
    }


def test_stored_rules_compared_with_themselves_are_the_same(spark, odd):
    stored = flatten_rule_documents(load_table(spark, odd, "rule_documents"))
    assert {r["status"] for r in rule_drift(stored, stored).collect()} == {"Same"}


def test_rebuilt_drift_covers_every_rule_once(spark, odd):
    out = RJ.rebuilt_rule_drift(spark, odd)
    assert out.count() == out.select("file", "source", "target").distinct().count()
    assert out.where("status = 'stored_only'").count() > 0
