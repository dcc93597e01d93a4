"""Visit submissions: duplicates, corrections and a merged store.

A visit record may be uploaded twice (identical rows) or corrected later (the
same id with a later load time). The latest submission wins.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructType

from formshift.functions.values import ident


def _places(*columns: str) -> tuple[Column, Column, Column]:
    """A key's bit in a table of 2^27 bits: its row, the number in that row, the bit."""
    h = F.xxhash64(*columns)
    return (h.bitwiseAND(32_767), F.shiftrightunsigned(h, 15).bitwiseAND(63).cast("int"),
            F.shiftrightunsigned(h, 21).bitwiseAND(63).cast("int"))


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows that may have one of ``keys``, and rows that have none.

    All rows of a key are in the first part, with a few others whose key falls on the
    same bit. The bits take 16 MB however many keys there are, so wide rows are told
    apart where they are read, without a shuffle or a sort.
    """
    row, number, bit = _places(*keys.columns)
    bits = (
        keys.select(row.alias("__row"), number.alias("number"), bit.alias("bit"))
        .groupBy("__row", "number").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))).alias("bits"))
        .groupBy("__row").agg(F.map_from_entries(F.collect_list(F.struct("number", "bits"))).alias("found"))
        .select("__row", F.transform(
            F.sequence(F.lit(0), F.lit(63)), lambda i: F.coalesce(F.try_element_at("found", i), F.lit(0).cast("long"))).alias("__bits")))
    marked = F.call_function("shiftright", F.get("__bits", number), bit).bitwiseAND(1) == 1
    found = (F.col("__row") == row) & marked
    return df.join(F.broadcast(bits), found, "left_semi"), df.join(F.broadcast(bits), found, "left_anti")


def latest_submissions(df: DataFrame, key: str = "record_id", order: str = "received_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``.

    Rows equal in key and order are copies, so any of them may be kept. Only keys
    with several rows are compared; the other rows pass as they are. The rank-1
    filter lets Spark keep only the top row per key in each task before the shuffle,
    so duplicates are dropped map-side.
    """
    repeated = df.groupBy(key).agg(F.count("*").alias("__n")).where("__n > 1").select(key)
    several, single = split_by_keys(df, repeated)
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return several.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn").unionAll(single)


def submission_changes(
    df: DataFrame, key: str = "record_id", order: str = "received_at", ignored: tuple[str, ...] = ()
) -> DataFrame:
    """What each submission changed against the one before it, answer by answer.

    One row per corrected submission and changed column: ``key``, ``order``,
    ``previous_at``, ``column`` (in lower case), ``old_text`` and ``new_text`` for
    texts, ``old_number`` and ``new_number`` for numbers. Two nulls are the same, and
    so are two NaN. Columns in ``ignored`` aren't compared. Rows equal in key and order
    are copies and count once; a null ``key`` or ``order`` names no submission.

    Which submissions follow each other is found from ``key`` and ``order`` alone.
    Only corrected records then fetch their answers, by key and time, so a record with
    very many submissions is spread over many tasks. Rows of other records are left out
    where they are read.
    """
    before = F.lag(order).over(Window.partitionBy(key).orderBy(order))
    steps = (
        df.select(key, order).where(F.col(key).isNotNull() & F.col(order).isNotNull()).distinct()
        .withColumn("__before", before).where("__before IS NOT NULL"))
    wanted = steps.select(key, F.col(order).alias("__step"), "__before", F.inline(F.array(
        F.struct(F.col(order).alias(order), F.lit(True).alias("__new")),
        F.struct(F.col("__before").alias(order), F.lit(False).alias("__new")))))
    # Answers of one type go into one array, so a change is found by its place.
    kinds: dict[str, list[str]] = {"string": [], "long": [], "double": []}
    for f in df.schema:
        if f.name not in (key, order, *ignored):
            kind = "long" if isinstance(f.dataType, IntegralType) else "double" if isinstance(f.dataType, NumericType) else "string"
            kinds[kind].append(f.name)
    kinds = {kind: names for kind, names in kinds.items() if names}
    answers = F.struct(*(F.array(*(F.col(ident(n)).cast(kind) for n in names)).alias(kind) for kind, names in kinds.items()))
    corrected, _ = split_by_keys(df, wanted.select(key, order))
    pairs = corrected.join(wanted, [key, order]).select(key, "__step", "__before", "__new", answers.alias("__answers")).groupBy(
        key, "__step", "__before",
    ).agg(
        F.first(F.when(~F.col("__new"), F.col("__answers")), ignorenulls=True).alias("__old"),
        F.first(F.when(F.col("__new"), F.col("__answers")), ignorenulls=True).alias("__now"))

    def changes(kind: str) -> Column:
        names = F.array(*(F.lit(n.lower()) for n in kinds[kind]))
        both = F.filter(
            F.arrays_zip(names.alias("name"), F.col(f"__old.{kind}").alias("old"), F.col(f"__now.{kind}").alias("now")),
            lambda c: ~c["old"].eqNullSafe(c["now"]))
        text = kind == "string"
        return F.transform(both, lambda c: F.struct(
            c["name"].alias("column"),
            *((c[side] if text else F.lit(None)).cast("string").alias(name) for side, name in (("old", "old_text"), ("now", "new_text"))),
            *((F.lit(None) if text else c[side]).cast("double").alias(name) for side, name in (("old", "old_number"), ("now", "new_number")))))

    return pairs.select(
        key, F.col("__step").alias(order), F.col("__before").alias("previous_at"), F.inline(F.concat(*map(changes, kinds))))


class VisitStore:
    """A table with one current row per key, kept as a log of batches.

    A merge writes its batch's rows and nothing else. Reading takes the latest row
    per key over all batches, so older and repeated submissions change nothing and
    a merge may be repeated. :meth:`compact` writes the current rows as one new
    batch, from which later reads start. A batch counts from the moment Spark has
    finished writing it. One writer at a time may use a store.
    """

    def __init__(self, spark: SparkSession, path: str, key: str = "record_id", order: str = "received_at"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.order = order

    def batches(self) -> list[str]:
        """Folders that make up the table, oldest first."""
        root = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        done = root.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(
            self.spark._jvm.org.apache.hadoop.fs.Path(root, "*/_SUCCESS"))
        names = sorted(s.getPath().getParent().getName() for s in done or ())
        compacted = [i for i, name in enumerate(names) if name.endswith("-all")]
        return names[compacted[-1] if compacted else 0 :]

    def _write(self, rows: DataFrame, kind: str) -> str:
        found = self.batches()
        number = int(found[-1].split("-")[0]) + 1 if found else 0
        name = f"{number:012d}-{uuid.uuid4().hex[:8]}-{kind}"
        rows.write.parquet(f"{self.path}/{name}")
        return name

    def merge(self, batch: DataFrame) -> str:
        """Add a batch of submissions. Returns the name of its folder.

        Telling repeated records apart takes several passes over the batch, so it is
        first written as it comes: its source is read and computed once.
        """
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/_incoming/{uuid.uuid4().hex}")
        batch.write.parquet(path.toString())
        try:
            incoming = self.spark.read.schema(batch.schema).parquet(path.toString())
            return self._write(latest_submissions(incoming, self.key, self.order), "new")
        finally:
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def compact(self) -> str:
        """Write the current rows as one batch that replaces all before it."""
        return self._write(self.read(), "all")

    def read(self, schema: StructType | None = None) -> DataFrame:
        """The latest row per key. A store without batches is an empty table of the
        given ``schema``."""
        found = self.batches()
        if not found:
            return self.spark.createDataFrame([], schema or StructType())
        return latest_submissions(self.spark.read.parquet(*(f"{self.path}/{b}" for b in found)), self.key, self.order)
