"""The whole migration from files: CSV records, JSON rule documents and a text
order list in, CSV out."""

import os
import tempfile
from formshift.sources import (
    load_table,
    read_name_list,
    read_rules,
    write_rules,
)


def test_two_dictionary_files_compare_like_the_table(spark, odd):
    import csv

    from formshift.operators.dictionary import curated_names
    from formshift.plans.compare import compare_dictionaries, compare_releases
    from formshift.sources import DICTIONARY_COLUMNS, read_dictionary

    run = tempfile.mkdtemp(prefix="run-dicts-")
    rows = load_table(spark, odd, "dictionary_rows")
    releases = sorted(r[0] for r in rows.select("release").distinct().collect())[-2:]
    paths = []
    for release in releases:
        path = os.path.join(run, f"{release}.csv")
        data = rows.where(rows.release == release).orderBy("row_pos").select(*DICTIONARY_COLUMNS).collect()
        with open(path, "w", encoding="utf-8", newline="") as fh:
            out = csv.writer(fh)
            out.writerow(DICTIONARY_COLUMNS)
            out.writerows(["" if v is None else v for v in r] for r in data)
        paths.append(path)
    curated = curated_names(load_table(spark, odd, "name_lists"))
    from_files = compare_dictionaries(read_dictionary(spark, paths[0], positions=True),
                                      read_dictionary(spark, paths[1], positions=True), curated)
    from_table = compare_releases(rows, curated)
    for section in ("unmatched", "status", "changed", "differences", "repeated"):
        assert from_files[section].count() == from_table[section].count(), section
    keys = {(r["variable_field_name"], r["status"]) for r in from_files["status"].collect()}
    assert keys == {(r["variable_field_name"], r["status"]) for r in from_table["status"].collect()}
