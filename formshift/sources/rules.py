"""Rule documents: nested JSON on disk, a flat rule table in use.

A rule document has four class lists in precedence order. Each rule names a
source and a target variable and holds entries; an entry has a mapping type and
value pairs. The flat rule table has one row per value pair with explicit
1-based positions, so order survives any shuffle.
"""

from __future__ import annotations

from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Class names and the document lists that hold them, in precedence order.
CLASS_LISTS = (
    ("direct", "direct_mappings"),
    ("conditional", "conditional_consistency"),
    ("structured", "structured_transformations"),
    ("high", "high_complexity"),
)
CLASS_RANK = {name: i + 1 for i, (name, _) in enumerate(CLASS_LISTS)}

PAIR = T.StructType(
    [
        T.StructField("source_value", T.StringType()),
        T.StructField("target_value", T.StringType()),
        T.StructField("reversible", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)
ENTRY = T.StructType([T.StructField("mapping_type", T.StringType()), T.StructField("mappings", T.ArrayType(PAIR))])
RULE = T.StructType(
    [
        T.StructField("source_variable", T.StringType()),
        T.StructField("target_variable", T.StringType()),
        T.StructField("entries", T.ArrayType(ENTRY)),
    ]
)
RULE_DOCUMENT_SCHEMA = T.StructType(
    [T.StructField("file", T.StringType()), T.StructField("built_at", T.TimestampType())]
    + [T.StructField(col, T.ArrayType(RULE)) for _, col in CLASS_LISTS]
)

RULE_TABLE_COLUMNS = (
    "file", "rule_class", "rule_pos", "source", "target", "entry_pos", "pair_pos",
    "kind", "source_value", "target_value", "reversible", "note",
)

# JSON layout written by spreadsheet-era tools: capitalised class lists, numbered
# version names for the variables, and a different entry-list name in the direct class.
_LEGACY_PAIR = T.StructType(
    [
        T.StructField("UDS3_value", T.StringType()),
        T.StructField("UDS4_value", T.StringType()),
        T.StructField("reversible", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)
_LEGACY_ENTRY = T.StructType(
    [T.StructField("mapping_type", T.StringType()), T.StructField("mappings", T.ArrayType(_LEGACY_PAIR))]
)
_LEGACY_RULE = T.StructType(
    [
        T.StructField("UDS3_variable", T.StringType()),
        T.StructField("UDS4_variable", T.StringType()),
        T.StructField("crosswalk_remappings", T.ArrayType(_LEGACY_ENTRY)),
        T.StructField("crosswalk_mappings", T.ArrayType(_LEGACY_ENTRY)),
    ]
)
_LEGACY_LISTS = ("Direct_Mappings", "Conditional_Consistency", "Structured_Transformations", "High_Complexity")
_LEGACY_SCHEMA = T.StructType([T.StructField(n, T.ArrayType(_LEGACY_RULE)) for n in _LEGACY_LISTS])

_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _nan_to_null(c):
    return F.when(c != "NaN", c)


def flatten_rule_documents(docs: DataFrame) -> DataFrame:
    """Rule documents -> rule table, one row per value pair.

    Rules without entries and entries without pairs still give one row, with
    the missing positions null; empty class lists give nothing. The text
    ``NaN`` (what a JSON reader makes of a NaN number) becomes null.
    """
    classes = F.array(
        *[F.struct(F.lit(name).alias("rule_class"), F.col(col).alias("rules")) for name, col in CLASS_LISTS]
    )
    lists = docs.select("file", F.inline(classes))
    rules = lists.select("file", "rule_class", F.posexplode("rules").alias("rp", "rule"))
    entries = rules.select(
        "file",
        "rule_class",
        (F.col("rp") + 1).alias("rule_pos"),
        F.col("rule.source_variable").alias("source"),
        F.col("rule.target_variable").alias("target"),
        F.posexplode_outer("rule.entries").alias("ep", "entry"),
    )
    pairs = entries.select(
        "file", "rule_class", "rule_pos", "source", "target",
        (F.col("ep") + 1).alias("entry_pos"),
        F.col("entry.mapping_type").alias("kind"),
        F.posexplode_outer("entry.mappings").alias("pp", "pair"),
    )
    return pairs.select(
        "file",
        "rule_class",
        F.col("rule_pos").cast("long"),
        "source",
        "target",
        F.col("entry_pos").cast("long"),
        (F.col("pp") + 1).cast("long").alias("pair_pos"),
        "kind",
        _nan_to_null(F.col("pair.source_value")).alias("source_value"),
        _nan_to_null(F.col("pair.target_value")).alias("target_value"),
        _nan_to_null(F.col("pair.reversible")).alias("reversible"),
        _nan_to_null(F.col("pair.note")).alias("note"),
    )


def _from_legacy(df: DataFrame) -> DataFrame:
    def convert(list_col: str):
        return F.transform(
            F.col(list_col),
            lambda r: F.struct(
                r["UDS3_variable"].alias("source_variable"),
                r["UDS4_variable"].alias("target_variable"),
                F.transform(
                    F.coalesce(r["crosswalk_remappings"], r["crosswalk_mappings"]),
                    lambda e: F.struct(
                        e["mapping_type"].alias("mapping_type"),
                        F.transform(
                            e["mappings"],
                            lambda m: F.struct(
                                m["UDS3_value"].alias("source_value"),
                                m["UDS4_value"].alias("target_value"),
                                m["reversible"].alias("reversible"),
                                m["note"].alias("note"),
                            ),
                        ).alias("mappings"),
                    ),
                ).alias("entries"),
            ),
        )

    return df.select(
        "file",
        F.lit(None).cast("timestamp").alias("built_at"),
        *[convert(legacy).alias(col) for legacy, (_, col) in zip(_LEGACY_LISTS, CLASS_LISTS)],
    )


def read_rule_documents(spark: SparkSession, folder: str, layout: str = "table") -> DataFrame:
    """Read every ``*.json`` rule document below ``folder``.

    ``layout='table'`` reads documents as :func:`write_rules` writes them (the
    file name comes from the partition folder). ``layout='legacy'`` reads
    one pretty-printed document per file in the capitalised layout; values are
    read as text, so JSON numbers become their text, and ``file`` is the file name.
    """
    reader = spark.read.option("multiLine", True).option("timestampFormat", _TS_FORMAT)
    if layout == "table":
        return reader.schema(RULE_DOCUMENT_SCHEMA).option("pathGlobFilter", "*.json").json(folder).select(
            *[f.name for f in RULE_DOCUMENT_SCHEMA.fields]
        )
    if layout == "legacy":
        raw = reader.schema(_LEGACY_SCHEMA).option("pathGlobFilter", "*.json").json(folder)
        # Spark gives the name as in a URL, where a plus stands for itself.
        raw = raw.withColumn("file", F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))))
        return _from_legacy(raw)
    raise ValueError(f"unknown layout {layout!r}")


def read_rules(spark: SparkSession, folder: str, layout: str = "table") -> DataFrame:
    """Read a folder of rule documents as the flat rule table."""
    return flatten_rule_documents(read_rule_documents(spark, folder, layout))


def _to_legacy(list_col: str, entries_name: str):
    def pair(m):
        return F.struct(
            m["source_value"].alias("UDS3_value"), m["target_value"].alias("UDS4_value"),
            m["reversible"].alias("reversible"), m["note"].alias("note"))

    def filled(values, convert):
        return F.coalesce(F.transform(values, convert), F.array())

    def entry(e):
        return F.struct(e["mapping_type"].alias("mapping_type"), filled(e["mappings"], pair).alias("mappings"))

    return filled(F.col(list_col), lambda r: F.struct(
        r["source_variable"].alias("UDS3_variable"), r["target_variable"].alias("UDS4_variable"),
        filled(r["entries"], entry).alias(entries_name)))


def export_rule_files(docs: DataFrame, folder: str) -> None:
    """Write each rule document as ``folder/<file>``, in the layout that
    ``read_rule_documents(..., layout="legacy")`` reads.

    Null values are written as JSON null; class, entry and pair lists that are
    empty or null as empty lists. Tasks write the documents into a folder of their
    own, from which each file then moves to its name: one rename per document.
    """
    spark = docs.sparkSession
    written = f"{folder.rstrip('/')}/_written-{uuid4().hex}"
    lists = [
        _to_legacy(col, "crosswalk_remappings" if name == "direct" else "crosswalk_mappings").alias(legacy)
        for legacy, (name, col) in zip(_LEGACY_LISTS, CLASS_LISTS)
    ]
    docs.select("file", *lists).repartition("file").write.partitionBy("file").option("ignoreNullFields", False).json(written)

    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    store = path(written).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for found in store.globStatus(path(f"{written}/file=*/*.json")):
        name = unquote(found.getPath().getParent().getName().removeprefix("file="))
        if not store.rename(found.getPath(), path(path(folder), name)):
            raise FileExistsError(f"{folder}/{name} can't be written; does it exist?")
    store.delete(path(written), True)


def write_rules(docs: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one JSON document per rule document, keeping null fields as JSON null.

    Documents are split by ``file``, so each lands in its own folder
    ``file=<name>``; one task writes each document.
    """
    (
        docs.repartition("file")
        .write.mode(mode)
        .partitionBy("file")
        .option("ignoreNullFields", False)
        .option("timestampFormat", _TS_FORMAT)
        .json(path)
    )
