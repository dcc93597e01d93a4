"""Near-duplicate documents by MinHash.

Each document's set of five-word shingles gets one permutation hash: the hash
range is cut into bins and the smallest shingle of each bin is kept, so one pass
over the set gives the whole signature. Bins that stay empty borrow from a
filled bin chosen by hashing (optimal densification). Bands of the signature are
bucket keys; documents that share a bucket are candidates.

A bucket of n documents gives at most 2n candidate pairs, not n squared: every
member is compared with two centres only. One centre is the member that shares
most buckets with others, which in a family of edited copies is the text they
descend from; the other is picked by hash, so different buckets of a family try
different centres. Candidate pairs are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formshift.llm.components import connected_components
from formshift.llm.words import mix, shingle_sets
from formshift.session import new_run_path
from formshift.sources.tables import load_table

SHINGLE_WORDS = 5
# Two documents are linked from this share of common shingles, in per cent.
LINK_PERCENT = 75
# 32 bands of 4 bins: a pair at 75 % similarity misses every band with
# probability (1 - 0.75**4)**32, about one in 200,000.
BANDS, BAND_BINS = 32, 4

_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def densify(bins: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Give each empty bin of each row the value of a filled bin of that row.
    The bins tried depend on the empty bin's number alone, so equal sets borrow
    alike. Rows without a filled bin stay as they are."""
    out, width = bins.copy(), bins.shape[1]
    row, col = np.nonzero(~filled & filled.any(axis=1)[:, None])
    attempt = 0
    while len(row):
        attempt += 1
        source = (mix((col + attempt * width).astype(np.uint64)) % np.uint64(width)).astype(np.int64)
        found = filled[row, source]
        out[row[found], col[found]] = bins[row[found], source[found]]
        row, col = row[~found], col[~found]
    return out


def band_keys(sets: list[np.ndarray], bands: int = BANDS, band_bins: int = BAND_BINS) -> np.ndarray:
    """One bucket key per band for each set of sorted 64-bit hashes."""
    width = bands * band_bins
    bins, filled = np.zeros((len(sets), width), np.uint64), np.zeros((len(sets), width), bool)
    span = np.uint64(2**64 // width + 1)
    for i, shingles in enumerate(sets):
        if len(shingles):
            at = (shingles // span).astype(np.int64)
            first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
            bins[i, at[first]], filled[i, at[first]] = shingles[first], True
    values = densify(bins, filled).reshape(len(sets), bands, band_bins)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(sets), bands))
    for k in range(band_bins):
        keys = mix(keys ^ values[:, :, k])
    return keys


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch["text"], SHINGLE_WORDS))
        keys = band_keys(sets).view(np.int64)
        sums = [np.array([mix(s ^ np.uint64(salt)).sum() for s in sets], np.uint64).view(np.int64) for salt in (1, 2)]
        lists = pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, keys.ravel())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, sums), lists],
            names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
        )


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(shingle_sets(batch["text_a"], SHINGLE_WORDS), shingle_sets(batch["text_b"], SHINGLE_WORDS), strict=True):
            common = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(common > 0 and 100 * common >= LINK_PERCENT * (len(x) + len(y) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def candidate_pairs(sets: DataFrame) -> DataFrame:
    """Candidate pairs ``(a, b)`` of ``sets(node, n_shingles, bands)``: each
    member of a bucket with the bucket's two centres, unless their sizes alone
    rule the link out."""
    spark = sets.sparkSession
    members = sets.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    path = new_run_path(spark, "buckets")
    members.join(shared, "bucket").write.parquet(path)
    members = spark.read.parquet(path)
    reach = members.groupBy("node").agg(F.sum("n").alias("reach"))
    centres = (
        members.join(reach, "node")
        .groupBy("bucket")
        .agg(
            F.max(F.struct("reach", -F.col("node"), "node", "n_shingles")).alias("hub"),
            F.max(F.struct(F.xxhash64("bucket", "node"), "node", "n_shingles")).alias("other"),
        )
        .select("bucket", *(F.struct(f"{c}.node", f"{c}.n_shingles").alias(c) for c in ("hub", "other")))
    )
    pairs = members.join(centres, "bucket").select(
        "node", "n_shingles", F.explode(F.array("hub", "other")).alias("centre")
    )
    smaller, larger = F.least("n_shingles", "centre.n_shingles"), F.greatest("n_shingles", "centre.n_shingles")
    return (
        pairs.where((F.col("node") != F.col("centre.node")) & (100 * smaller >= LINK_PERCENT * larger))
        .select(F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b"))
        .distinct()
    )


def near_duplicate_components(documents: DataFrame) -> DataFrame:
    """Link documents whose five-word shingle sets overlap by 75 % or more.

    Takes ``documents(doc_id, text)``; other columns are ignored. Returns a row
    ``(doc_id, n_shingles, component_id, kept)`` for each row with an id:
    ``component_id`` is the smallest id that links reach and ``kept`` marks the
    document that stands for its component.

    A text of fewer than five words is one shingle. A null or wordless text has
    none and is linked with nothing. Equal texts are grouped before the search,
    so a text copied a million times is compared once. Rows that share an id
    count as one document.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    path = new_run_path(spark, "sketches")
    documents.mapInArrow(_sketches, _SKETCH).write.parquet(path)
    sketches = spark.read.parquet(path)

    same = ["n_shingles", "set_a", "set_b"]
    sets = sketches.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    pairs = candidate_pairs(sets).checkpoint()
    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    path = new_run_path(spark, "candidate-texts")
    documents.join(involved, "doc_id").write.parquet(path)
    texts = spark.read.parquet(path)
    links = (
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .mapInArrow(_confirmed, "a long, b long")
    )
    labels = connected_components(links).withColumnRenamed("node", "first_id")
    groups = (
        sketches.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("first_id"))
        .join(labels, "first_id", "left")
        .select(*same, F.coalesce("component", "first_id").alias("component_id"))
    )
    component = F.coalesce("component_id", "doc_id")
    return sketches.join(groups, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one document of each group of near duplicates, with all its columns: the
    one with the smallest id.

    Rows are told apart by id and text together, so different texts stay although
    they have no id or share one. A row without an id is kept only if its whole group
    has none. Of rows equal in both, one stays; texts without words are no duplicates.
    """
    key = F.xxhash64("doc_id", "text")
    found = near_duplicate_components(documents.select(key.alias("doc_id"), "text")).select("doc_id", "component_id").distinct()
    ids = documents.select(key.alias("key"), "doc_id").distinct().withColumnRenamed("doc_id", "id")
    first = F.min(F.struct(F.col("id").isNull(), "id", "key"))
    kept = found.join(ids, found["doc_id"] == ids["key"]).groupBy("component_id").agg(first.alias("first")).select(F.col("first.key").alias("key"))
    name = "key"
    while name in documents.columns:
        name = f"_{name}"
    return (
        documents.withColumn(name, key).join(kept.withColumnRenamed("key", name), name)
        .dropDuplicates([name]).select(documents.columns)
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicate_components(load_table(spark, folder, "documents"))
