"""Shards of nearly equal size by sampled splitters.

Documents are ordered by a hash of their text, so copies of a text lie side by
side. A sample of keys, in which a document's chance grows with its size, gives
splitters that cut this order into ranges of about equal bytes. Ranges that turn
out overfull, because one text fills them or the sample was unlucky, are
subdivided by a hash of the document id. Running totals inside each part and over
the parts then give every document its exact place in the whole order, and the
shards are equal stretches of that order.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formshift.session import new_run_path
from formshift.sources.tables import load_table

SHARDS = 40
# Bytes charged for a document besides its text.
RECORD_BYTES = 16
# Sampled keys per range; the sample is what the job gathers on the driver.
SAMPLES_PER_RANGE = 32
# Rows that one range should hold at most, so that a task sorts it in memory.
RANGE_ROWS = 500_000


def _splitters(records: DataFrame, ranges: int, total: int) -> list[int]:
    """Keys that cut the order into ``ranges`` ranges of about equal bytes."""
    chance = F.col("size") * F.lit(ranges * SAMPLES_PER_RANGE / max(total, 1))
    draw = F.pmod(F.xxhash64("doc_id", "text_crc32", F.lit("sample")), F.lit(2**32)) / F.lit(float(2**32))
    sample = sorted(r.key for r in records.where(draw < chance).select("key").collect())
    step = max(1, len(sample) // ranges)
    return sorted(set(sample[step::step]))


def _with_range(records: DataFrame, splitters: list[int]) -> DataFrame:
    """Add each record's range: the number of splitters that its key reaches.
    A table over the key's leading bits leaves only a few splitters to compare."""
    bits = max(4, len(splitters).bit_length())
    cells = []
    for cell in range(-(2 ** (bits - 1)), 2 ** (bits - 1)):
        low, high = cell << (64 - bits), (cell + 1) << (64 - bits)
        first, last = bisect_left(splitters, low), bisect_left(splitters, high)
        cells.append((cell, first, splitters[first:last]))
    table = records.sparkSession.createDataFrame(cells, "cell long, first long, inside array<long>")
    reached = F.size(F.filter("inside", lambda s: s <= F.col("key")))
    # As many rows as splitters, whose number the sample bounds.
    return (
        records.withColumn("cell", F.shiftright("key", 64 - bits))
        .join(F.broadcast(table), "cell")
        .withColumn("range", F.col("first") + reached)
        .drop("cell", "first", "inside")
    )


def shard_by_size(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Deal ``documents(doc_id, text)`` into ``shards`` shards of nearly equal bytes.

    Returns ``(doc_id, size, text_crc32, shard, slot)`` for every row, where
    ``size`` is the text's UTF-8 bytes plus a fixed charge and ``slot`` counts
    0, 1, 2, ... within the shard. Copies of a text share a shard except where a
    cut falls between them. A null text has no bytes. Rows with equal or null ids
    are separate rows. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    path = new_run_path(spark, "shard-records")
    documents.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
    ).write.parquet(path)
    records = spark.read.parquet(path)
    rows, total = records.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()

    ranges = max(4 * shards, rows // RANGE_ROWS)
    placed = _with_range(records, _splitters(records, ranges, total))
    limit_bytes, limit_rows = max(1, 2 * total // ranges), max(1, 2 * rows // ranges)
    parts = (
        placed.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .select("range", F.ceil(F.greatest(F.col("bytes") / limit_bytes, F.col("rows") / limit_rows)).alias("parts"))
    )
    # One row per range.
    placed = placed.join(F.broadcast(parts), "range").withColumn(
        "part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.col("parts"))
    )
    order = Window.partitionBy("range", "part").orderBy("key", "doc_id", "size")
    running = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("before", F.coalesce(F.sum("size").over(running), F.lit(0))).withColumn(
        "place", F.row_number().over(order) - 1
    )
    path = new_run_path(spark, "shard-places")
    placed.write.parquet(path)
    placed = spark.read.parquet(path)

    earlier = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .select(
            "range", "part",
            F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("first_byte"),
            F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first_row"),
        )
    )
    # One row per part; a document belongs to the shard that holds its middle.
    middle = F.col("first_byte") + F.col("before") + F.expr("size div 2")
    share = F.floor(middle * F.lit(shards) / F.lit(max(total, 1)))
    placed = placed.join(F.broadcast(starts), ["range", "part"]).select(
        "doc_id", "size", "text_crc32",
        F.least(share, F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("first_row") + F.col("place")).alias("row"),
    )
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot, under the law that shards hold equal bytes."""
    return shard_by_size(load_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
