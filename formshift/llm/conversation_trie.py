"""Prefix trie of conversations, with totals over every subtree.

Conversations that begin alike share the nodes of their common turns. A node is
found by a hash of its whole prefix, so the trie is one aggregate over turns and
is never built by following links.

Totals over subtrees use a centroid decomposition. A node's weight, the number of
turns in and below it over all conversations, is known from that same aggregate,
so a balanced cut needs no search: in each component the deepest node that still
weighs the current limit is taken out, what hangs below it is added up once, and
that sum goes to the nodes on the path from there to the component's top. Then
the limit is halved. A trie as deep as a chain or as wide as a star takes equally
few steps. Components that fit one task are added up there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formshift.llm.joins import join_frequent_keys
from formshift.session import new_run_path

# Turns of one conversation that share a task while they are put in order.
SLICE = 1024
# Components of at most this weight are added up in one task. Above MOST_CUTS
# times as many turns the limit grows with the trie, which bounds the number of
# nodes taken out in one step, as each of them weighs the limit or more.
PIECE, MOST_CUTS = 50_000, 50_000
# Member ids joined to one text before a node's texts are hashed in order.
IDS_PER_TEXT = 500


def _written(table: DataFrame, name: str) -> DataFrame:
    path = new_run_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``turns(conv_id, turn, role, text)`` with ``depth``, a turn's place in its
    conversation from 1, and ``length``, the conversation's number of turns.

    The order is by turn, null first, then by role and text. Null roles and texts
    are empty. Turns without a ``conv_id`` are left out. A long conversation is
    numbered slice by slice.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")),
    ).withColumn("slice", F.coalesce(F.floor(F.col("turn") / SLICE), F.lit(-(2**62))))
    inside = Window.partitionBy("conv_id", "slice").orderBy(F.asc_nulls_first("turn"), "role", "text")
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy("conv_id", "slice").agg(F.count("*").alias("n")).select(
        "conv_id", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.sum("n").over(whole).alias("length"),
    )
    return (
        rows.withColumn("at", F.row_number().over(inside))
        .join(slices, ["conv_id", "slice"])
        .select("conv_id", "turn", "role", "text", (F.col("before") + F.col("at")).alias("depth"), "length")
    )


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with two hashes of its conversation up to there. A turn is
    hashed with its place, so the exclusive or of such hashes stands for their
    sequence and can be put together from slices."""
    rows = numbered_turns(turns).select(
        "conv_id", "depth", "length", F.char_length("text").cast("long").alias("n_chars"),
        *(F.xxhash64(F.lit(salt), "depth", "role", "text").alias(c) for salt, c in ((1, "a"), (2, "b"))),
        F.floor(F.col("depth") / SLICE).alias("slice"),
    )
    inside = Window.partitionBy("conv_id", "slice").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy("conv_id", "slice").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")).select(
        "conv_id", "slice",
        *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("a", "b")),
    )
    return (
        rows.withColumns({c: F.bit_xor(c).over(inside) for c in ("a", "b")})
        .join(slices, ["conv_id", "slice"])
        .select(
            "conv_id", "depth", "length", "n_chars",
            *(F.col(c).bitwiseXOR(F.col(f"{c}_before")).alias(c) for c in ("a", "b")),
        )
    )


def _steps(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for each conversation (``member``) and each node it passes. A node
    is named by its smallest member, ``conv_id``, and its depth."""
    prefixes = _written(_prefixes(turns), "prefixes")
    lengths = prefixes.where("depth = 1").select("conv_id", "length")
    if conversations is not None:
        ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
        lengths = ids.join(lengths, "conv_id", "full").fillna(0, ["length"])
    roots = lengths.select("conv_id", F.lit(0).cast("long").alias("depth"), "length",
                           *(F.lit(0).cast("long").alias(c) for c in ("n_chars", "a", "b")))
    paths = _written(roots.unionByName(prefixes), "paths")
    node = ["depth", "a", "b"]
    nodes = paths.groupBy(node).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("n_chars").alias("n_chars"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight"),
    )
    members = paths.select(F.col("conv_id").alias("member"), *node, (F.col("depth") == F.col("length")).alias("ends"))
    steps = _written(
        join_frequent_keys(members, nodes, node, F.col("n_convs") > max(1, paths.count() / 1000)).drop("a", "b"), "members"
    )
    above = steps.select("member", (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    return _written(steps.join(above, ["member", "depth"], "left"), "steps")


def _component_sums(values: list[str]):
    """A function that adds up whole components: each node's values go to its
    parent, deepest nodes first."""

    def add(table: pa.Table) -> pa.Table:
        conv, depth, top, top_depth = (table[c].to_numpy() for c in ("conv_id", "depth", "top", "top_depth"))
        parent, n = table["parent_conv_id"].fill_null(0).to_numpy(), len(table)
        code = np.unique(np.concatenate((conv, parent)), return_inverse=True)[1] * (depth.max() + 2)
        own, above = code[:n] + depth, code[n:] + depth - 1
        order, inner = np.argsort(own), np.flatnonzero((conv != top) | (depth != top_depth))
        target = np.zeros(n, np.int64)
        target[inner] = order[np.searchsorted(own[order], above[inner])]
        inner = inner[np.argsort(-depth[inner], kind="stable")]
        sums = [table[c].to_numpy().copy() for c in values]
        for rows in np.split(inner, np.flatnonzero(np.diff(depth[inner])) + 1):
            for s in sums:
                np.add.at(s, target[rows], s[rows])
        found = [pa.array(s + table[f"{c}_below"].to_numpy()) for s, c in zip(sums, values, strict=True)]
        return pa.table([table["conv_id"], table["depth"], *found], names=["conv_id", "depth", *values])

    return add


def subtree_sums(nodes: DataFrame, steps: DataFrame, values: list[str], piece: int = PIECE) -> DataFrame:
    """Sums of the long columns ``values`` over each node's subtree, as rows
    ``(conv_id, depth, *values)``.

    ``nodes(conv_id, depth, parent_conv_id, weight, *values)`` is a trie in which a
    node weighs more than its children together; ``steps(member, depth, conv_id,
    parent_conv_id)`` tells which node each conversation passes at each depth.
    """
    root = nodes.where("depth = 0").select("conv_id", "weight").first() or (0, 0)
    heaviest, piece = root[1], max(piece, root[1] / MOST_CUTS)
    bins = int(2 * heaviest / piece) + 1
    component, zero = ["top", "top_depth"], F.lit(0).cast("long")
    state = nodes.select(
        "conv_id", "depth", "parent_conv_id", "weight", *values, F.lit(root[0]).cast("long").alias("top"),
        zero.alias("top_depth"), *(zero.alias(f"{c}_below") for c in values),
    )
    children = steps.select(
        F.col("member").alias("conv_id"), (F.col("depth") - 1).alias("cut_depth"),
        F.col("conv_id").alias("child"), F.col("parent_conv_id").alias("child_parent"),
    )
    while heaviest > piece:
        # Two siblings can't both weigh half of their component, so the nodes of
        # this weight are the path from the cut node to the component's top.
        heaviest /= 2
        on_path = F.col("weight") >= heaviest
        cuts = state.where(on_path).groupBy(component).agg(F.max(F.struct("depth", "conv_id", "weight")).alias("cut"))
        rows = state.join(F.broadcast(cuts), component, "left").select(
            "*", F.col("cut.depth").alias("cut_depth"), F.col("cut.conv_id").alias("cut_id"), F.col("cut.weight").alias("cut_weight")
        ).drop("cut")
        deeper = F.coalesce(F.col("depth") > F.col("cut_depth"), F.lit(False))
        is_cut = F.coalesce((F.col("depth") == F.col("cut_depth")) & (F.col("conv_id") == F.col("cut_id")), F.lit(False))
        under = F.col("child_parent") == F.col("cut_id")
        below = rows.where(deeper).join(children, ["conv_id", "cut_depth"]).select(
            *rows.columns, under.alias("lower"),
            F.when(under, F.col("child")).otherwise(F.col("top")).alias("new_top"),
            F.when(under, F.col("cut_depth") + 1).otherwise(F.col("top_depth")).alias("new_top_depth"),
        )
        others = rows.where(~deeper).select(
            *rows.columns, is_cut.alias("lower"),
            F.when(is_cut, F.col("conv_id")).otherwise(F.col("top")).alias("new_top"),
            F.when(is_cut, F.col("depth")).otherwise(F.col("top_depth")).alias("new_top_depth"),
        )
        rows = _written(below.unionByName(others), "components")
        lower = rows.where("lower").groupBy(component).agg(*(F.sum(c).alias(f"{c}_lower") for c in values))
        on_path = F.col("cut_id").isNotNull() & on_path
        # The cut node is complete: its own values are in the sum that it gets.
        state = rows.join(F.broadcast(lower), component, "left").select(
            "conv_id", "depth", "parent_conv_id",
            F.when(is_cut, 0).when(on_path, F.col("weight") - F.col("cut_weight")).otherwise(F.col("weight")).alias("weight"),
            *(F.when(is_cut, 0).otherwise(F.col(c)).alias(c) for c in values),
            F.col("new_top").alias("top"), F.col("new_top_depth").alias("top_depth"),
            *(
                (F.col(f"{c}_below") + F.when(on_path, F.col(f"{c}_lower")).otherwise(0)).alias(f"{c}_below")
                for c in values
            ),
        )
    schema = "conv_id long, depth long, " + ", ".join(f"{c} long" for c in values)
    return state.groupBy(F.pmod(F.xxhash64(*component), F.lit(bins))).applyInArrow(_component_sums(values), schema)


def _id_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Member ids of sorted rows, comma-joined in runs of one node."""
    for batch in batches:
        conv, depth, member = (batch[c].to_numpy() for c in ("conv_id", "depth", "member"))
        new = np.flatnonzero((np.diff(conv) != 0) | (np.diff(depth) != 0)) + 1
        edges = [0, *new.tolist(), len(conv)]
        starts = [at for a, b in zip(edges[:-1], edges[1:], strict=True) for at in range(a, b, IDS_PER_TEXT)]
        ids = member.tolist()
        texts = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c[starts]) for c in (conv, depth, member)), pa.array(texts, pa.string())],
            names=["conv_id", "depth", "first", "ids"],
        )


def _text_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts in order, which may span batches."""
    node, digest = None, None
    for batch in batches:
        done = []
        for conv, depth, ids in zip(*(batch[c].to_pylist() for c in ("conv_id", "depth", "ids")), strict=True):
            if node == (conv, depth):
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (conv, depth), hashlib.sha256()
            digest.update(ids.encode())
        yield _hash_rows(done)
    if node:
        yield _hash_rows([(*node, digest.hexdigest())])


def _hash_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[], [], []]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)],
        names=["conv_id", "depth", "ends_sha256"],
    )


def _ends(steps: DataFrame) -> DataFrame:
    node = ["conv_id", "depth"]
    return (
        steps.where("ends").select(*node, "member")
        .repartitionByRange(*node, "member").sortWithinPartitions(*node, "member")
        .mapInArrow(_id_texts, "conv_id long, depth long, first long, ids string")
        .repartition(*node).sortWithinPartitions(*node, "first")
        .mapInArrow(_text_hashes, "conv_id long, depth long, ends_sha256 string")
    )


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, piece: int = PIECE) -> DataFrame:
    """The prefix trie of ``turns(conv_id, turn, role, text)``, a row per node.

    A node at depth d is a distinct sequence of first d turns, compared by role and
    text; the root has depth 0. Its members are the conversations that begin so.

    - ``conv_id``: the smallest member; with ``depth`` it names the node
    - ``parent_conv_id``: the parent's ``conv_id`` (root: null)
    - ``n_convs``, ``n_children``: members and children
    - ``n_leaves``: childless nodes in the subtree, which includes the node
    - ``saved_tokens``: code points that sharing saves in the subtree: each node's
      last text times its members but one
    - ``ends_sha256``: SHA-256 of the ids of members that end here, ascending and
      comma-joined

    ``conversations(conv_id)`` adds conversations without turns. Null roles and
    texts are empty, and turns without a ``conv_id`` are left out. Turns with equal
    numbers are ordered by role and text; repeated rows are turns like others.
    Further columns are ignored. Without any conversation there is no node.
    """
    steps = _steps(turns, conversations)
    nodes = steps.where("member = conv_id").drop("member", "ends")
    children = nodes.where("depth > 0").groupBy(
        F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")
    ).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children"])
    nodes = _written(nodes.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "weight",
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved_tokens"),
    ), "nodes")
    values = ["n_leaves", "saved_tokens"]
    return (
        nodes.drop("weight", *values)
        .join(subtree_sums(nodes, steps, values, piece), ["conv_id", "depth"])
        .join(_ends(steps), ["conv_id", "depth"], "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *values,
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
