"""Manifests against hash trees built from sorted lists, and proofs of changed rows."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from formshift.llm.manifest import FAN_OUT, folded_root, leaf_digest, merkle_manifest

DOCUMENTS = "doc_id long, source string, lang string, n_chars long, text string, leaf string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + FAN_OUT]) for i in range(0, len(nodes), FAN_OUT)]
    return nodes[0]


def test_roots_equal_trees_over_sorted_documents(spark):
    # One large source, several small ones, one without a name; ids with wide gaps and signs.
    rows = [(i * 37 - 3000, "big", "en", i, f"tëxt {i}", "x") for i in range(300)]
    rows += [(i, f"s{i % 20}", None, None, None, "x") for i in range(50_000, 50_040)]
    rows += [(2**62, None, "de", 0, "", "x"), (-(2**62), None, "de", 0, "", "x"), (9, "alone", "de", 1, "a", "x")]
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, s or ""))
    roots = {s: tree_root([leaf(r) for r in sorted(r for r in rows if r[1] == s)]) for s in sources}
    got = merkle_manifest(spark.createDataFrame(rows, DOCUMENTS).repartition(7)).withColumn("folded", folded_root("leaf"))
    found = {r["doc_id"]: r for r in got.collect()}
    assert len(found) == len(rows)
    for row in rows:
        result = found[row[0]]
        assert (result["leaf"], result["subroot"]) == (leaf(row), roots[row[1]])
        assert result["root"] == result["folded"] == tree_root([roots[s] for s in sources])


def test_a_changed_field_breaks_the_proof_of_its_row_only(spark):
    documents = spark.createDataFrame([(i, "s", "en", 1, "a", "x") for i in range(40)], DOCUMENTS)
    # The text of document 7 is changed for the test.
    changed = documents.withColumn("now", leaf_digest(text=F.when(F.col("doc_id") == 7, "b").otherwise(F.col("text"))))
    got = merkle_manifest(changed, ["now"]).where(folded_root("now") != F.col("root"))
    assert [r["doc_id"] for r in got.collect()] == [7]


def test_rows_without_an_id_and_with_a_shared_one_all_have_proofs(spark):
    rows = [(None, "s", "en", 1, "a", "x")] * 3 + [(None, None, None, None, None, None)] + [(4, "s", "en", 1, t, "x") for t in "aab"]
    got = merkle_manifest(spark.createDataFrame(rows, DOCUMENTS)).withColumn("folded", folded_root("leaf")).collect()
    assert sorted(r["leaf"] for r in got) == sorted(leaf(r) for r in rows)
    assert {r["folded"] for r in got} == {got[0]["root"]}


def test_an_empty_table_has_no_manifest(spark):
    assert merkle_manifest(spark.createDataFrame([], DOCUMENTS)).collect() == []
