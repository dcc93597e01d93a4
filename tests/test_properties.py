"""Properties that hold whatever the data: self-comparison, side swaps and
round trips, on small rows built here (odd texts included) and on the tables."""

import os
import tempfile

from pyspark.sql import functions as F

from formshift.operators import dictionary as D
from formshift.operators.rules import build_rule_documents
from formshift.sources import flatten_rule_documents, load_table
from formshift.sources.dictionary import DICTIONARY_COLUMNS

LINE = ("project_id", "release", "row_pos", *DICTIONARY_COLUMNS)


def _line(project, release, pos, name, label, annotation=None):
    values = {c: None for c in DICTIONARY_COLUMNS}
    values.update(variable_field_name=name, form_name="form_a1", field_type="text", field_label=label,
                  field_annotation=annotation)
    return (project, release, pos, *[values[c] for c in DICTIONARY_COLUMNS])


def _frame(spark, lines):
    schema = "project_id long, release string, row_pos long, " + ", ".join(f"{c} string" for c in DICTIONARY_COLUMNS)
    return spark.createDataFrame(lines, schema)


def test_release_compared_with_a_copy_of_itself_has_no_differences(spark, sf001):
    rows = load_table(spark, sf001, "dictionary_rows")
    latest = D.latest_release(rows)
    copy = latest.withColumn("release", F.concat(F.col("release"), F.lit("~copy")))
    pairs = D.release_pairs(latest.unionByName(copy))
    assert D.unmatched_entries(pairs, LINE).count() == 0
    assert D.field_differences(pairs).count() == 0
    assert {r["status"] for r in D.diff_status(pairs).collect()} <= {"Same"}


def test_swapping_releases_swaps_the_unmatched_sides(spark):
    lines = [
        _line(1, "2020.1", 1, "a", "A"),
        _line(1, "2020.1", 2, "old", "gone"),
        _line(1, "2021.1", 1, "a", "A "),
        _line(1, "2021.1", 2, "new", "added"),
        _line(1, "2021.1", 3, "A", "case differs"),
        _line(2, "2019.1", 1, "solo", "only one release"),
    ]
    forward = D.release_pairs(_frame(spark, lines))
    swapped_lines = [(p, {"2020.1": "2021.1", "2021.1": "2020.1"}.get(r, r), *rest) for p, r, *rest in lines]
    backward = D.release_pairs(_frame(spark, swapped_lines))

    def sides(pairs):
        return {(r["side"], r["variable_field_name"]) for r in D.unmatched_entries(pairs, LINE).collect()}

    assert sides(forward) == {("prior", "old"), ("new", "new"), ("new", "A")}
    flip = {"prior": "new", "new": "prior"}
    assert sides(backward) == {(flip[s], n) for s, n in sides(forward)}
    # Trailing space counts as a difference; a project with one release gives nothing.
    assert {(r["project_id"], r["variable_field_name"], r["status"]) for r in D.diff_status(forward).collect()} == {
        (1, "a", "DIFFERENT")
    }


def test_current_instance_annotation_is_ignored(spark):
    lines = [
        _line(1, "1", 1, "v", "x", None),
        _line(1, "2", 1, "v", "x", "[current-instance]='1'"),
        _line(1, "1", 2, "w", "x", ""),
        _line(1, "2", 2, "w", "x", None),
    ]
    pairs = D.release_pairs(_frame(spark, lines))
    assert {r["variable_field_name"]: r["status"] for r in D.diff_status(pairs).collect()} == {"v": "Same", "w": "Same"}


def test_repeated_variable_is_reported_not_compared(spark):
    lines = [
        _line(1, "1", 1, "v", "x"),
        _line(1, "1", 2, "v", "y"),
        _line(1, "2", 1, "v", "z"),
    ]
    pairs = D.release_pairs(_frame(spark, lines))
    assert D.diff_status(pairs).count() == 0
    assert D.repeated_keys(pairs).count() == 1


def test_built_rules_flatten_to_one_pair_per_joined_mapping_row(spark, sf001):
    mappings = load_table(spark, sf001, "mapping_rows")
    variables = load_table(spark, sf001, "target_fields")
    # The table repeats some sheet rows; the documents hold each once.
    docs = build_rule_documents(mappings, variables, F.lit("2024-01-01 00:00:00").cast("timestamp"))
    assert docs.count() == mappings.select("file").distinct().count()
    flat = flatten_rule_documents(docs).where(F.col("pair_pos").isNotNull())
    joined = mappings.join(
        variables.select("file", F.col("variable").alias("target_element")), ["file", "target_element"]
    ).where(F.col("source_element").isNotNull())
    assert flat.count() == joined.dropDuplicates(["file", "row_pos"]).count() < joined.count()


def test_one_pass_report_equals_the_sections(spark, odd):
    from collections import Counter

    from formshift.plans.compare import compare_releases, compare_report, report_table

    rows = load_table(spark, odd, "dictionary_rows")
    curated = D.curated_names(load_table(spark, odd, "name_lists"))
    sections = Counter(map(tuple, report_table(compare_releases(rows, curated)).collect()))
    one_pass = Counter(map(tuple, compare_report(rows, curated).collect()))
    assert sections == one_pass


def test_one_pass_audit_equals_the_sections(spark, odd):
    from collections import Counter

    from formshift.plans.audit import audit_drift, audit_report, audit_report_table

    sheets = load_table(spark, odd, "target_fields")
    rows = load_table(spark, odd, "dictionary_rows")
    curated = D.curated_names(load_table(spark, odd, "name_lists"))
    sections = Counter(map(tuple, audit_report_table(audit_drift(sheets, rows, curated)).collect()))
    one_pass = Counter(map(tuple, audit_report(sheets, rows, curated).collect()))
    assert sections == one_pass


def test_hot_variable_is_spread_and_reported_as_repeated(spark):
    lines = [_line(1, "1", i, "hot", f"v{i % 3}") for i in range(1, 3001)]
    lines += [_line(1, "2", 1, "hot", "x"), _line(1, "1", 5000, "a", "x"), _line(1, "2", 2, "a", "y")]
    pairs = D.release_pairs(_frame(spark, lines))
    keyed = D.keyed_lines(pairs)
    plan = keyed._jdf.queryExecution().executedPlan().toString()
    assert "__salt" in plan
    got = keyed.groupBy("variable_field_name", "n_prior", "n_new", "status").count().collect()
    assert {tuple(r) for r in got} == {("hot", 3000, 1, None, 3001), ("a", 1, 1, "DIFFERENT", 2)}


def test_two_dictionary_tables_compare_with_reconciled_columns(spark):
    import pytest

    from formshift.plans.compare import compare_dictionaries

    prior = spark.createDataFrame(
        [(1, "a", "A", None), (2, "old", "gone", None), (3, "b", "B", None)],
        "row_pos long, variable_field_name string, field_label string, legacy string",
    )
    new = spark.createDataFrame(
        [(1, "a", "A", None), (2, "b", "B", "note"), (3, "new", "added", None)],
        "row_pos long, variable_field_name string, field_label string, field_note string",
    )
    out = compare_dictionaries(prior, new)
    assert {(r["variable_field_name"], r["status"]) for r in out["status"].collect()} == {("a", "Same"), ("b", "DIFFERENT")}
    assert {(r["Variable"], r["Field"], r["PriorDict"], r["NewDict"]) for r in out["differences"].collect()} == {
        ("b", "field_note", None, "note")
    }
    assert {(r["side"], r["variable_field_name"], r["Index"]) for r in out["unmatched"].collect()} == {
        ("prior", "old", 2), ("new", "new", 3)
    }
    filled = prior.withColumn("legacy", F.lit("x"))
    with pytest.raises(ValueError):
        compare_dictionaries(filled, new)


def test_release_summary_counts_each_kind_of_change(spark):
    lines = [
        _line(1, "2020.1", 1, "same", "x"), _line(1, "2021.1", 1, "same", "x"),
        _line(1, "2020.1", 2, "edit", "x"), _line(1, "2021.1", 2, "edit", "y"),
        _line(1, "2020.1", 3, "gone", "x"), _line(1, "2021.1", 3, "new", "x"),
        _line(1, "2020.1", 4, "twice", "x"), _line(1, "2020.1", 5, "twice", "x"), _line(1, "2021.1", 4, "twice", "x"),
        _line(1, "2019.1", 1, "older", "x"),
        _line(2, "a", 1, "v", "x"), _line(2, "b", 1, "v", "x"),
        _line(3, "only", 1, "v", "x"),
    ]
    got = {tuple(r) for r in D.release_summary(D.release_pairs(_frame(spark, lines))).collect()}
    assert got == {(1, "2020.1", "2021.1", 1, 1, 1, 1, 1), (2, "a", "b", 0, 0, 0, 1, 0)}


def test_dictionary_files_read_with_their_line_positions(spark):
    import csv

    from formshift.sources import read_dictionary

    folder = tempfile.mkdtemp(prefix="run-dict-")
    # Made-up dictionary lines; one label spans two physical lines and holds a comma and quotes.
    files = {
        "r1.csv": [("a", "form_a1", 'Label, with "quotes"\nand a break'), ("b", "form_a1", "plain")],
        "r2.csv": [("c", "form_b1", "x"), ("d", "form_b1", "y"), ("e", "form_b1", "z")],
    }
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            out = csv.writer(fh, lineterminator="\n")
            out.writerow(DICTIONARY_COLUMNS)
            for key, form, label in lines:
                row = dict.fromkeys(DICTIONARY_COLUMNS, "")
                row.update(variable_field_name=key, form_name=form, field_label=label)
                out.writerow([row[c] for c in DICTIONARY_COLUMNS])
    df = read_dictionary(spark, folder, positions=True)
    got = sorted((r["variable_field_name"], r["row_pos"], r["field_label"]) for r in df.collect())
    assert got == [
        ("a", 1, 'Label, with "quotes"\nand a break'), ("b", 2, "plain"),
        ("c", 1, "x"), ("d", 2, "y"), ("e", 3, "z"),
    ]


def test_name_list_lines_are_numbered_exactly_when_a_file_is_split(spark):
    from formshift.sources import read_name_list

    folder = tempfile.mkdtemp(prefix="run-names-")
    names = [f" Name{i}\r" if i % 7 else f"\tname{i}  " for i in range(1, 401)]
    with open(os.path.join(folder, "order.txt"), "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(names))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        df = read_name_list(spark, folder, lower=True)
        got = sorted((r["line_no"], r["name"]) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(i, f"name{i}") for i in range(1, 401)]
