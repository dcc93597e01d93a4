"""Data-dictionary releases as CSV files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formshift.sources.headers import read_csv_by_name
from formshift.sources.tables import line_positions

# Text columns of a dictionary line, in file order.
DICTIONARY_COLUMNS = (
    "variable_field_name", "form_name", "section_header", "field_type", "field_label", "choices",
    "field_note", "text_validation", "validation_min", "validation_max", "identifier",
    "branching_logic", "required_field", "custom_alignment", "question_number",
    "matrix_group_name", "matrix_ranking", "field_annotation",
)

# The headers that study databases give these columns when they export a dictionary.
EXPORT_HEADERS = {
    "Variable / Field Name": "variable_field_name",
    "Form Name": "form_name",
    "Section Header": "section_header",
    "Field Type": "field_type",
    "Field Label": "field_label",
    "Choices, Calculations, OR Slider Labels": "choices",
    "Field Note": "field_note",
    "Text Validation Type OR Show Slider Number": "text_validation",
    "Text Validation Min": "validation_min",
    "Text Validation Max": "validation_max",
    "Identifier?": "identifier",
    "Branching Logic (Show field only if...)": "branching_logic",
    "Required Field?": "required_field",
    "Custom Alignment": "custom_alignment",
    "Question Number (surveys only)": "question_number",
    "Matrix Group Name": "matrix_group_name",
    "Matrix Ranking?": "matrix_ranking",
    "Field Annotation": "field_annotation",
}

# Null token for reading: a NUL character, which dictionary text never holds.
# Only an unquoted empty field then reads as null, while a quoted empty field
# (the empty text) stays empty.
NULL_TOKEN = "\u0000"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
}


def write_dictionary_files(df: DataFrame, path: str, keys=("project_id", "release"), mode: str = "errorifexists") -> list:
    """Write each release (one value of ``keys``) as one CSV file with a header.

    Null is written as an unquoted empty field and the empty text as ``""``,
    so both survive a read. Returns nothing; files land in ``key=value`` folders.
    """
    (
        df.repartition(*keys)
        .write.mode(mode)
        .partitionBy(*keys)
        .options(**_CSV_OPTIONS)
        .csv(path)
    )


def read_dictionary(
    spark: SparkSession,
    paths,
    schema: T.StructType | None = None,
    positions: bool = False,
    base_path: str | None = None,
    headers: Mapping[str, str] = EXPORT_HEADERS,
) -> DataFrame:
    """Read dictionary CSV files, keeping every text verbatim.

    Columns are found by their header names, whatever their order in a file: by the
    names of :data:`DICTIONARY_COLUMNS` or those that ``headers`` maps to them.
    ``paths`` is a file, a folder or a list; a missing path is an error. With
    ``positions=True`` each line gets ``row_pos``, its 1-based position in its
    file, taken at the scan.
    """
    if isinstance(paths, str):
        paths = [paths]
    reader = spark.read.options(**_CSV_OPTIONS).option("nullValue", NULL_TOKEN)
    if base_path:
        reader = reader.option("basePath", base_path)
    if schema is None:
        schema = T.StructType([T.StructField(c, T.StringType()) for c in DICTIONARY_COLUMNS])
    if not positions:
        return read_csv_by_name(spark, reader, list(paths), schema, headers=headers)
    place = ("_metadata.file_path", "_metadata.file_block_start")
    return line_positions(read_csv_by_name(spark, reader, list(paths), schema, place, headers)).drop("file_path")


def load_dictionary_exports(spark: SparkSession, path: str) -> DataFrame:
    """All dictionaries under ``path`` as one table, ready for comparison.

    Each lies in a folder ``project_id=.../release=...`` as its study database
    exported it. ``Index`` is a line's place in its file, from 1. Texts stay as they
    are; an empty field is null, whether it is quoted or not.
    """
    schema = T.StructType([
        *(T.StructField(c, T.StringType()) for c in DICTIONARY_COLUMNS),
        T.StructField("project_id", T.LongType()), T.StructField("release", T.StringType()),
    ])
    lines = read_dictionary(spark, path, schema, positions=True)
    return lines.select(
        "project_id", "release", F.col("row_pos").alias("Index"), *(F.nullif(F.col(c), F.lit("")).alias(c) for c in DICTIONARY_COLUMNS)
    )
