"""Merkle manifest of a document table: one hash for the whole, and for every
document a proof that it belongs to it.

Documents are leaves, ordered by id within their source. A leaf's place comes
from bitmaps instead of a sort of the documents: each source keeps one 64-bit word
for every 64 consecutive ids that occur, and a directory tells how many ids lie
before each word, so a place is that number plus the set bits below the
document's own. Sixteen neighbours at a time are then gathered into a slot array
and hashed, until one node is left for each source, and the same again over the
sources.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formshift.session import new_run_path

FAN_OUT = 16
WORD_BITS = 6  # a bitmap word covers 2**6 ids
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def _written(table: DataFrame, name: str) -> DataFrame:
    path = new_run_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a document's fields, each as its UTF-8 length, a colon and its
    value, or a dash if null. ``changed`` replaces fields by other expressions."""
    values = [changed.get(c, F.col(c)).cast("string") for c in FIELDS]
    return F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values
    )), 256)


def running_total(table: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """``table`` with ``name``, the sum of ``value`` over all rows before each row in
    the given order, null first. Tasks hold ranges of rows and share only their sums."""
    rows = _written(table.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ranges")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum(value).alias("in_part")).select(
        "part", F.coalesce(F.sum("in_part").over(before), F.lit(0)).alias("before_part")
    )
    inside = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(F.broadcast(parts), "part")
        .withColumn(name, F.col(name) + F.col("before_part"))
        .drop("part", "before_part")
    )


def _placed_leaves(leaves: DataFrame) -> tuple[DataFrame, int, int]:
    """Each leaf with its tree, its place there and the tree's size; also the
    number of trees and the largest size."""
    tree = ["source", "copy"]
    bit = F.col("id").bitwiseAND(2**WORD_BITS - 1).cast("int")
    one = F.lit(1).cast("long")
    words = leaves.groupBy(*tree, "word").agg(F.bit_or(F.call_function("shiftleft", one, bit)).alias("bits"))
    words = running_total(words.withColumn("n", F.bit_count("bits").cast("long")), [*tree, "word"], "n", "before")
    words = _written(words, "words")
    trees = words.groupBy(tree).agg(F.min("before").alias("start"), F.sum("n").alias("size"), F.lit(1).alias("one"))
    trees = _written(running_total(trees, tree, "one", "tree"), "trees")
    count, largest = trees.agg(F.count("*"), F.max("size")).first()
    # Sources hold ranges of the directory, so a word finds its tree by where it
    # starts. Sources are few beside words; AQE splits a source that holds many.
    same = [F.col(f"w.{c}").eqNullSafe(F.col(f"t.{c}")) for c in tree]
    words = words.alias("w").join(trees.alias("t"), same).select(
        "w.source", "w.copy", "w.word", "bits", "tree", "size", (F.col("before") - F.col("start")).alias("before")
    )
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"w.{c}")) for c in (*tree, "word")]
    below = F.col("bits").bitwiseAND(F.bitwise_not(F.call_function("shiftleft", -one, bit)))
    placed = leaves.alias("l").join(words.alias("w"), same).select(
        "tree", "size", (F.col("before") + F.bit_count(below)).alias("place"), "digest", "kept"
    )
    return placed, count, largest or 0


def _gather(nodes: DataFrame, *payload: str) -> DataFrame:
    """Slot arrays of up to ``FAN_OUT`` neighbours, each with the digest of the node
    above them. The one node of a finished tree passes unchanged."""
    slots = F.array_sort(F.collect_list(F.struct((F.col("place") % FAN_OUT).cast("int").alias("slot"), "digest", *payload)))
    digest = F.when(F.col("size") > 1, F.sha2(F.concat_ws("", "slots.digest"), 256)).otherwise(F.col("slots")[0]["digest"])
    return _written(
        nodes.groupBy("tree", F.floor(F.col("place") / FAN_OUT).alias("run"), "size").agg(slots.alias("slots"))
        .withColumn("above", digest), "runs"
    )


def _rise(runs: DataFrame) -> DataFrame:
    return runs.select(
        "tree", F.ceil(F.col("size") / FAN_OUT).alias("size"), F.col("run").alias("place"), F.col("above").alias("digest")
    )


def _height(size: int) -> int:
    levels = 0
    while size > 1:
        size, levels = -(-size // FAN_OUT), levels + 1
    return levels


def _descend(runs: DataFrame, above: DataFrame) -> DataFrame:
    """The nodes in ``runs``, each with its siblings put before the path above."""
    slot, digests = F.col("node.slot"), F.col("slots.digest")
    step = F.struct(
        F.concat_ws("", F.slice(digests, F.lit(1), slot)).alias("before"),
        F.concat_ws("", F.slice(digests, slot + 2, F.lit(FAN_OUT))).alias("after"),
    )
    path = F.when(F.col("size") > 1, F.concat(F.array(step), "path")).otherwise(F.col("path"))
    rest = [c for c in above.columns if c not in ("tree", "place", "path")]
    return (
        runs.drop("above").join(above.withColumnRenamed("place", "run"), ["tree", "run"])
        .select("*", F.explode("slots").alias("node"))
        .select("tree", (F.col("run") * FAN_OUT + slot).alias("place"), *rest, path.alias("path"), "node")
    )


def merkle_manifest(documents: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """A row for each row of ``documents(doc_id, source, lang, n_chars, text)``.

    - ``doc_id``, and the columns that ``keep`` names, as they are
    - ``leaf``: the row's own digest, see :func:`leaf_digest`
    - ``subroot``, ``root``: the digests of its source and of all documents
    - ``path``: from the leaf to the root, the digests ``before`` and ``after`` it in
      each group of neighbours; :func:`folded_root` and :func:`proof_digest` use it

    A null source is a source of its own and comes first. A row without an id takes
    one derived from its digest. Where rows share source and id, the first by digest
    is the leaf, and each further one goes to a further tree of that source, which
    follows it. An empty table has no root and gives no rows. Columns that ``keep``
    doesn't name are ignored; kept ones may not bear the names above.
    """
    doc_id = F.col("doc_id").cast("long")
    leaves = documents.select(
        F.col("source").cast("string").alias("source"), leaf_digest().alias("digest"),
        F.struct(doc_id.alias("doc_id"), *keep).alias("kept"),
    ).withColumn("id", F.coalesce("kept.doc_id", F.xxhash64("digest")))
    leaves = leaves.withColumn("word", F.call_function("shiftright", "id", F.lit(WORD_BITS)))
    copies = Window.partitionBy("source", "word", "id").orderBy("digest")
    placed, trees, largest = _placed_leaves(_written(leaves.withColumn("copy", F.row_number().over(copies)), "leaves"))

    levels = [_gather(placed, "kept")]
    for _ in range(1, _height(largest)):
        levels.append(_gather(_rise(levels[-1])))
    subroots = levels[-1].select(
        F.lit(0).cast("long").alias("tree"), F.lit(trees).cast("long").alias("size"),
        F.col("tree").alias("place"), F.col("above").alias("digest"),
    )
    top = [_gather(subroots)]
    for _ in range(1, _height(trees)):
        top.append(_gather(_rise(top[-1])))

    nodes = top[-1].select(
        "tree", F.col("run").alias("place"), F.col("above").alias("root"),
        F.array().cast("array<struct<before:string,after:string>>").alias("path"),
    )
    for runs in reversed(top):
        nodes = _descend(runs, nodes.drop("node"))
    nodes = nodes.select(
        F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "root", F.col("node.digest").alias("subroot"), "path"
    )
    for runs in reversed(levels):
        nodes = _descend(runs, nodes.drop("node"))
    return nodes.select("node.kept.*", F.col("node.digest").alias("leaf"), "subroot", "root", "path")


def proof_digest(path: str = "path") -> Column:
    """SHA-256 of all digests on a path, from the leaf's neighbours upwards."""
    return F.sha2(F.concat_ws("", F.transform(path, lambda s: F.concat(s["before"], s["after"]))), 256)


def folded_root(leaf: Column | str, path: str = "path") -> Column:
    """The root that follows from a leaf and its path. It equals the manifest's root
    only if the leaf is the one that the manifest was made from."""
    return F.aggregate(
        path, F.col(leaf) if isinstance(leaf, str) else leaf,
        lambda digest, s: F.sha2(F.concat(s["before"], digest, s["after"]), 256),
    )
