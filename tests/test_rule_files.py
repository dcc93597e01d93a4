"""Rule documents as files: the layout this library writes, and the older
hand-built layout with capitalised class lists and numbered version keys."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from formshift.sources import load_table, read_rules, write_rules

# A hand-written document in the older layout. Values are JSON numbers, NaN,
# null or text; one rule has no entries.
LEGACY = {
    "Direct_Mappings": [
        {
            "UDS3_variable": "SEX",
            "UDS4_variable": "BIRTHSEX",
            "crosswalk_remappings": [
                {
                    "mapping_type": "Response LEVELS",
                    "mappings": [
                        {"UDS3_value": 1, "UDS4_value": 1, "reversible": "Yes", "note": None},
                        {"UDS3_value": 2.0, "UDS4_value": "2", "reversible": "Yes", "note": "NA"},
                    ],
                }
            ],
        }
    ],
    "Conditional_Consistency": [{"UDS3_variable": "EMPTY", "UDS4_variable": "EMPTY4", "crosswalk_mappings": []}],
    "Structured_Transformations": [
        {
            "UDS3_variable": "PDYR",
            "UDS4_variable": "PDAGE",
            "crosswalk_mappings": [
                {
                    "mapping_type": "Structured mapping",
                    "mappings": [
                        {"UDS3_value": "PDAGE + BIRTHYR", "UDS4_value": "PDYR – BIRTHYR", "reversible": "No",
                         "note": float("nan")}
                    ],
                }
            ],
        }
    ],
    "High_Complexity": [],
}


def test_legacy_layout_flattens_to_the_rule_table(spark):
    folder = tempfile.mkdtemp(prefix="run-rules-")
    with open(os.path.join(folder, "A1_mappings.json"), "w", encoding="utf-8") as fh:
        json.dump(LEGACY, fh, indent=4, ensure_ascii=False)
    with open(os.path.join(folder, "notes.txt"), "w", encoding="utf-8") as fh:
        fh.write("not a rule file")
    got = sorted(map(tuple, read_rules(spark, folder, layout="legacy").collect()), key=repr)
    f = "A1_mappings.json"
    assert got == sorted(
        [
            (f, "direct", 1, "SEX", "BIRTHSEX", 1, 1, "Response LEVELS", "1", "1", "Yes", None),
            (f, "direct", 1, "SEX", "BIRTHSEX", 1, 2, "Response LEVELS", "2.0", "2", "Yes", "NA"),
            (f, "conditional", 1, "EMPTY", "EMPTY4", None, None, None, None, None, None, None),
            (f, "structured", 1, "PDYR", "PDAGE", 1, 1, "Structured mapping", "PDAGE + BIRTHYR", "PDYR – BIRTHYR",
             "No", None),
        ],
        key=repr,
    )


def test_exported_files_have_their_names_and_keys(spark):
    # Made-up documents, one with nulls and missing lists.
    from formshift.sources import RULE_DOCUMENT_SCHEMA, export_rule_files

    pair = (" é\n", None, "Yes", "")
    rule = ("S", "T", [("Conformity", [pair]), ("Conformity", None)])
    docs = spark.createDataFrame(
        [("A 1=x.json", None, [rule], None, [("S", None, None)], []), ("B.json", None, [], [rule], [], [])], RULE_DOCUMENT_SCHEMA)
    folder = tempfile.mkdtemp(prefix="run-rules-")
    export_rule_files(docs, folder)
    assert sorted(f for f in os.listdir(folder) if f[0] != ".") == ["A 1=x.json", "B.json"]
    with open(os.path.join(folder, "A 1=x.json"), encoding="utf-8") as fh:
        found = json.load(fh)
    mapping = {"UDS3_value": " é\n", "UDS4_value": None, "reversible": "Yes", "note": ""}
    entries = [{"mapping_type": "Conformity", "mappings": [mapping]}, {"mapping_type": "Conformity", "mappings": []}]
    assert found == {
        "Direct_Mappings": [{"UDS3_variable": "S", "UDS4_variable": "T", "crosswalk_remappings": entries}],
        "Conditional_Consistency": [],
        "Structured_Transformations": [{"UDS3_variable": "S", "UDS4_variable": None, "crosswalk_mappings": []}],
        "High_Complexity": [],
    }
    assert {r.file for r in read_rules(spark, folder, layout="legacy").collect()} == {"A 1=x.json", "B.json"}


def test_written_documents_read_back_without_loss(spark, odd):
    docs = load_table(spark, odd, "rule_documents")
    path = os.path.join(tempfile.mkdtemp(prefix="run-rules-"), "docs")
    write_rules(docs, path)
    back = read_rules(spark, path)
    from formshift.sources import flatten_rule_documents

    want = flatten_rule_documents(docs)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert back.select("file").distinct().count() == docs.select(F.col("file")).distinct().count()


def test_summary_level_maps_equal_the_level_map_operator(spark, odd):
    from formshift.operators.rules import RULE_KEY, level_maps, rule_summaries
    from formshift.profile import study_profile
    from formshift.sources import flatten_rule_documents

    table = flatten_rule_documents(load_table(spark, odd, "rule_documents"))
    summary = {
        tuple(r[k] for k in RULE_KEY): [tuple(x) for x in (r["levels"] or [])]
        for r in rule_summaries(table, study_profile()).collect()
    }
    merged = {}
    for r in level_maps(table).collect():
        merged.setdefault(tuple(r[k] for k in RULE_KEY), []).append((r["key_pos"], r["source_value"], r["target_value"]))
    for key, pairs in merged.items():
        assert summary[key] == [(s, t) for _, s, t in sorted(pairs)]
    assert all(not v for k, v in summary.items() if k not in merged)
