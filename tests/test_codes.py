"""Codes without a mapping, and code maps turned around, on made-up rules."""

from formshift.plans.codes import reverse_level_maps, unmapped_codes
from formshift.profile import Profile

RULES = "file string, rule_class string, rule_pos long, source string, target string, entry_pos long, pair_pos long, " \
        "kind string, source_value string, target_value string, reversible string, note string"


def rule_table(spark, rules):
    """Rules given as (position, source, target, [(kind, source value, target value, reversible)])."""
    rows = [("f", "high", pos, source, target, i, 1, *pair, None) for pos, source, target, pairs in rules
            for i, pair in enumerate(pairs, 1)]
    return spark.createDataFrame(rows, RULES)


def level(source, target, reversible="Yes"):
    return ("Response LEVELS 1", source, target, reversible)


def test_unmapped_codes_count_records_over_rows_and_slots(spark):
    rules = rule_table(spark, [
        (1, "SEX", "S", [level("1", "1"), level("02 | 3", "2"), level(None, "9"), level("other", "7")]),
        (2, "SEX", "T", [level("1", "1")]),
        (3, "KID###PDX", "K", [level("040", "4")]),
        (4, "AGE", "A", [level("1", "1"), ("Conformity", "0-9", "0-9", "No")]),
        (5, "NAME", "N", [level("1", "1")]), (6, "GONE", "G", [level("1", "1")])])
    nan, inf = float("nan"), float("inf")
    visits = spark.createDataFrame(
        [(1, 1, 40.0, 5.0, 7.0, "x"), (1, 2, 5.0, None, 7.0, "x"), (2, 2, nan, 5.0, 7.0, "x"), (3, 8, inf, -inf, 7.0, "x")],
        "record_id long, SEX long, KID1PDX double, KID2PDX double, AGE double, NAME string")
    found = unmapped_codes(visits, rules, Profile(templates={"kid###pdx": 3}))
    assert {(r.rule_pos, r.source, r.code, r.records) for r in found.collect()} == {
        (1, "sex", 8.0, 1), (2, "sex", 2.0, 2), (2, "sex", 8.0, 1), (3, "kid###pdx", 5.0, 2)}
    assert unmapped_codes(visits, rules.limit(0), Profile()).count() == 0


def test_reversed_maps_know_where_the_way_back_is_open(spark):
    rules = rule_table(spark, [(1, "a", "B", [
        level("1", "x", "No"), level("1", "x"), level("2", "y"), level("3", "y"), level("4 | 5", "z"), level("6", "w"),
        level("6", "w", "No"), level("NA", "v"), level('grep("k", a)', "u"), level("7", ""), level(" 8", "t")])])
    found = reverse_level_maps(rules).collect()
    assert {(r.from_variable, r.to_variable, r.from_value, r.to_value, r.ambiguous) for r in found} == {
        ("B", "a", "x", "1", False), ("B", "a", "y", None, True), ("B", "a", "z", None, True), ("B", "a", "t", " 8", False)}
