import csv
import gzip

from formshift.plans.compare import compare_dictionaries
from formshift.sources import read_dictionary
from formshift.sources.dictionary import DICTIONARY_COLUMNS


def test_dictionary_columns_may_be_exchanged(spark, tmp_path):
    columns = list(DICTIONARY_COLUMNS)
    columns[0], columns[4] = columns[4], columns[0]
    (tmp_path / "d.csv").write_text(",".join(columns) + "\nA label,,,,ptid" + "," * 13 + "\n")
    (row,) = read_dictionary(spark, str(tmp_path), positions=True).collect()
    assert (row.variable_field_name, row.field_label, row.row_pos) == ("ptid", "A label", 1)


def test_two_exported_dictionaries_are_compared(spark, tmp_path):
    # Made-up dictionaries under the headers of an export, the second with exchanged columns.
    names = ["Variable / Field Name", "Field Label", "Choices, Calculations, OR Slider Labels"]
    lines = [["ptid", "Participant", ""], ["sex", "Sex, as\nreported", "1, Male | 2, Female"], ["old", "Gone", ""]]
    for file, order, rows in (("prior", [0, 1, 2], lines), ("new", [2, 0, 1], [lines[0], ["sex", "Sex", lines[1][2]], ["age", "Age", ""]])):
        with open(tmp_path / f"{file}.csv", "w", newline="") as out:
            csv.writer(out).writerows([[row[i] for i in order] for row in [names, *rows]])
    prior, new = (read_dictionary(spark, str(tmp_path / f"{f}.csv"), positions=True) for f in ("prior", "new"))
    sections = compare_dictionaries(prior, new, spark.createDataFrame([("ptid",), ("sex",), ("old",), ("age",)], "variable_field_name string"))
    assert {(r.variable_field_name, r.status) for r in sections["status"].collect()} == {("ptid", "Same"), ("sex", "DIFFERENT")}
    assert {r.variable_field_name for r in sections["unmatched"].collect()} == {"old", "age"}
