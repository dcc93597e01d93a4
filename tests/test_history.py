"""Dictionary wordings over releases, central updates, corrections and site mappings, on made-up rows."""

from formshift.operators.visits import submission_changes
from formshift.plans.codes import outdated_codes, restored_codes, translated_codes
from formshift.plans.history import definition_history, merge_update, repeated_variables
from formshift.plans.sites import _site_codes, mapping_agreement, migrate_by_site
from formshift.profile import Profile
from tests.test_codes import level, rule_table

LINES = "project_id long, release string, variable_field_name string, field_type string, field_label string, choices string"


def test_runs_end_where_the_wording_changes_or_the_variable_is_missing(spark):
    def lines(variable, *labels):
        return [(1, f"r{i}", variable, "text", label, None) for i, label in enumerate(labels, 1) if label != "-"]

    table = spark.createDataFrame(
        [*lines("kept", "a", "a", "a"), *lines("reworded", "a", "b", "b"), *lines("back", "a", "-", "a"),
         *lines("empty", None, "", None), *lines("gone", "a", "a", "-"), *lines("twice", "a", "a", "a"), *lines("twice", "b")], LINES)
    found = {(r.variable_field_name, r.version, r.first_release, r.last_release, r.field_label, r.ending)
             for r in definition_history(table).collect()}
    assert found == {
        ("kept", 1, "r1", "r3", "a", "current"), ("reworded", 1, "r1", "r1", "a", "changed"), ("reworded", 2, "r2", "r3", "b", "current"),
        ("back", 1, "r1", "r1", "a", "dropped"), ("back", 2, "r3", "r3", "a", "current"), ("empty", 1, "r1", "r3", None, "current"),
        ("gone", 1, "r1", "r2", "a", "dropped")}
    assert [(r.release, r.variable_field_name, r.lines) for r in repeated_variables(table).collect()] == [("r1", "twice", 2)]
    assert definition_history(table.limit(0)).count() == 0


def test_an_update_keeps_local_edits_and_counts_conflicts(spark):
    def dictionary(**variables):
        return spark.createDataFrame(
            [(1, name, *v) for name, versions in variables.items() for v in versions],
            "project_id long, variable_field_name string, label string, note string")

    old = [("a", None)]
    base = dictionary(same=old, edited=old, clash=old, both=old, cut=old, cut_edited=old, left=old, left_edited=old, gone=old, twice=old * 2)
    local = dictionary(same=[("a", "")], edited=[("a", "mine")], clash=[("mine", "x")], both=[("b", None)], left=old,
                       left_edited=[("mine", None)], own=[("o", "o")], twice=old)
    update = dictionary(same=[("b", None)], edited=[("b", None)], clash=[("theirs", "x")], both=[("b", None)], cut=old,
                        cut_edited=[("theirs", None)], added=[("n", None)], twice=old)
    found = {r.variable_field_name: (r.label, r.note, r.conflicts) for r in merge_update(base, local, update, ("label", "note")).collect()}
    assert found == {
        "same": ("b", None, 0), "edited": ("b", "mine", 0), "clash": ("mine", "x", 1), "both": ("b", None, 0),
        "cut_edited": ("theirs", None, 1), "left_edited": ("mine", None, 1), "own": ("o", "o", 0), "added": ("n", None, 0)}


def test_corrections_compare_each_submission_with_the_one_before(spark):
    nan = float("nan")
    visits = spark.createDataFrame(
        [(1, 10, "x", 1, nan, "f"), (1, 10, "x", 1, nan, "f"), (1, 20, "x ", 1, nan, "g"), (1, 30, "x ", None, 2.5, "h"),
         (2, 10, "x", 1, 1.0, "f"), (2, 10, "x", 1, 1.0, "f"), (None, 10, "x", 1, 1.0, "f"), (None, 20, "y", 1, 1.0, "f")],
        "id long, at long, NAME string, N int, `A.B` double, file string")
    found = submission_changes(visits, "id", "at", ignored=("file",))
    assert {str(tuple(r)) for r in found.collect()} == {
        "(1, 20, 10, 'name', 'x', 'x ', None, None)", "(1, 30, 20, 'n', None, None, 1.0, None)",
        "(1, 30, 20, 'a.b', None, None, nan, 2.5)"}


def test_codes_go_back_where_one_answer_leads_to_them(spark):
    rules = rule_table(spark, [
        (1, "SEX", "S", [level("1", "a"), level("2 | 3", "b"), level("03", "c", "No"), level("4", "d"), level("5", "NA"), level("6", "a")]),
        (2, "SEX", "T", [level("1", "x"), ("Conformity", "0-9", "0-9", "No")])])
    visits = spark.createDataFrame([(i, i) for i in range(1, 8)], "record_id long, SEX long")
    found = restored_codes(translated_codes(visits, rules, Profile()), rules).collect()
    assert {(r.record_id, r.column, r.target, r.code, r.value, r.status) for r in found} == {
        (1, "sex", "s", "a", None, "ambiguous"), (6, "sex", "s", "a", None, "ambiguous"), (2, "sex", "s", "b", None, "ambiguous"),
        (3, "sex", "s", "c", None, "one_way"), (4, "sex", "s", "d", "4", "restored")}


def test_outdated_codes_know_slots_and_skip_repeated_names(spark):
    rules = rule_table(spark, [(1, "A", "KID###X", [level("1", "1"), level("2", "02"), level("3", "")]), (2, "A", "Twice", [level("1", "9")])])
    lines = spark.createDataFrame(
        [(1, "r1", "kid1x", "radio", "", "7, old"), (1, "r2", "Kid1x", "radio", "", "1, one |2, two"), (1, "r2", "kid2x", "yesno", "", None),
         (1, "r2", "kid3x", "radio", "", "5, five"), (1, "r2", "twice", "radio", "", "1, a"), (1, "r2", "TWICE", "text", "", None)], LINES)
    found = outdated_codes(rules, lines, {"kid": 2}).collect()
    assert {(r.variable, r.target_value, r.levels) for r in found} == {("Kid1x", "02", "1 | 2"), ("kid2x", "02", "1 | 0")}


def test_sites_agree_on_one_answer_only(spark):
    rows = spark.createDataFrame(
        [("s/1/w", "a", "T", "k", "1", "1"), ("s/2/w", "A", "t", "k", "1", "1"), ("s/2/w", "A", "t", "k", "1", None),
         ("w", "B", "t", "k", "", "2"), ("s/1/w", "b", "t", "k", None, "2"), ("s/1/w", "b", "t", "k", None, "2")],
        "file string, source_element string, target_element string, mapping_type string, source_value string, target_value string")
    found = mapping_agreement(rows).drop("form_file", "kind", "target")
    assert {tuple(r) for r in found.collect()} == {
        ("A", "1", "1", 2, 2, False), ("A", "1", None, 1, 2, False), ("B", None, "2", 2, 2, True)}


def test_visits_follow_the_rules_of_their_own_site(spark):
    rules = spark.createDataFrame(
        [("a", 1, "high", 1, 1, "Sex", "S", "1", "late"), ("a", 1, "direct", 2, 1, "SEX", "S", "1", "early"),
         ("a", 1, "direct", 2, 2, "SEX", "S", "1.0", "NA"), ("a", 1, "direct", 3, 1, "SEX", "S", "2", "old"),
         ("a", 1, "direct", 3, 2, "SEX", "S", "02", ""), ("a", 1, "direct", 3, 3, "SEX", "S", "3 | 4", "none"),
         ("b", 2, "direct", 1, 1, "SEX", "S", "1", "b"), ("b", 2, "direct", 2, 1, "KID###PDX", "KID###E", "40", "7"),
         ("b", 2, "direct", 3, 1, "GONE", "G", "1", "1")],
        "site string, workbook_id long, rule_class string, rule_pos long, entry_pos long, source string, target string, "
        "source_value string, target_value string").selectExpr("*", "'Response LEVELS 1' AS kind")
    visits = spark.createDataFrame(
        [(1, "a", 1, 40.0), (2, "a", 2, None), (3, "a", 3, None), (4, "b", 1, 40.0), (5, "c", 1, 40.0), (6, None, 1, None)],
        "id long, site string, SEX long, KID2PDX double")
    found = migrate_by_site(visits, rules, ("id",))
    assert found.columns == ["site", "id", "kid2e__kid2pdx", "s__sex"]
    assert {tuple(r)[1:] for r in found.collect()} == {
        (1, None, "late"), (2, None, ""), (3, None, None), (4, "7", "b"), (5, None, None), (6, None, None)}
    assert migrate_by_site(visits, rules.limit(0), ("id",)).count() == 6
    assert {r.source for r in _site_codes(rules, ["sex"]).collect()} == {"sex", "kid###pdx"}
