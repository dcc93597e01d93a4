"""Token sequences of fixed length: concatenate all documents and cut.

Every task writes the token ids of its documents with their running total inside
the task's partition. The partitions' totals are then summed in order, which gives
each document its place in one endless row of tokens, and that row is cut into
windows. A document that crosses a window's edge continues in the next window.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formshift.session import new_run_path
from formshift.sources.tables import load_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# Words whose token ids a task remembers before it starts afresh.
REMEMBERED_WORDS = 350_000
# Marks that end a word after a letter or digit. The letter that turns into two
# characters in lower case is left out.
MARKS_AT_END = re.compile(r"[,.!?;:$%&*#](?<=[^\W_İ].)[,.!?;:$%&*#]*(?= |$)")


class WordTokens(dict):
    """Token ids of words as little-endian 32-bit integers, found when first asked
    for. A word of letters is encoded once for all its spellings in capitals."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model

    def __missing__(self, word: str) -> bytes:
        # Lower case of a final sigma depends on the letters around it.
        lowered = word.lower() if word.isalpha() and "Σ" not in word else word
        if lowered != word:
            ids = self[lowered]
        else:
            if word.isascii() and word.isalpha():
                # Plain lower-case letters reach the model as they are.
                found = [token.id for token in self.model.tokenize(word)]
            else:
                found = self.tokenizer.encode(word, add_special_tokens=False).ids
            ids = pack(f"<{len(found)}I", *found)
        self[word] = ids
        return ids


@lru_cache(maxsize=1)
def token_encoder(tokenizer_path: str) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their token ids as little-endian 32-bit integers.

    The tokenizer must ignore case, drop white space, and never join tokens across
    a space or from letters to punctuation. Then the ids of a text are those of its
    words in turn, and each different word is encoded once, without the marks that
    may follow it. A worker process keeps the words it has seen.
    """
    from tokenizers import Tokenizer

    # The tasks already keep all cores busy.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    known = WordTokens(Tokenizer.from_file(tokenizer_path))

    def encode(texts: list[str]) -> list[bytes]:
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        split = (MARKS_AT_END.sub(r" \g<0>", text.replace("\n", " ")).split(" ") for text in texts)
        return [b"".join(map(known.__getitem__, words)) for words in split]

    return encode


def _tokens(tokenizer_path: str | None, end: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_encoder(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
        part, total, last = TaskContext.get().partitionId(), 0, np.array([end], "<u4").tobytes()
        for batch in batches:
            for first in range(0, len(batch), 256):
                rows = batch.slice(first, 256)
                ids = [found + last for found in encode([t or "" for t in rows["text"].to_pylist()])]
                counts = np.array([len(x) // 4 for x in ids], np.int64)
                starts = total + np.cumsum(counts) - counts
                total += int(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array([part] * len(rows), pa.int64()), pa.array(starts), pa.array(counts),
                     pa.array(ids, pa.binary())],
                    names=["doc_id", "part", "part_start", "doc_tokens", "ids"],
                )

    return run


def pack_documents(
    documents: DataFrame, tokenizer_path: str | None = None, length: int = SEQUENCE_TOKENS, end: int = END_OF_DOCUMENT
) -> DataFrame:
    """Pack ``documents(doc_id, text)`` into sequences of ``length`` tokens.

    Returns a row for each piece of a document: ``(doc_id, start, length,
    doc_tokens, sequence_id, offset, ids)``, where ``start`` counts the document's
    tokens before the piece, ``offset`` is the piece's place in its sequence and
    ``ids`` holds its token ids as little-endian 32-bit integers. Every document
    ends in the token ``end``, so an empty or null text is that token alone. All
    sequences are full but the last. ``tokenizer_path`` defaults to
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    spark = documents.sparkSession
    path = new_run_path(spark, "tokens")
    documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _tokens(tokenizer_path, end), "doc_id long, part long, part_start long, doc_tokens long, ids binary"
    ).write.option("compression", "zstd").parquet(path)
    tokens = spark.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition that was written.
    offsets = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_offset"))
    first, stop = F.col("at"), F.col("at") + F.col("doc_tokens")
    window = F.explode(F.sequence(F.expr(f"at div {length}"), F.expr(f"(at + doc_tokens - 1) div {length}")))
    begin = F.greatest(first, F.col("sequence_id") * length)
    return (
        tokens.join(F.broadcast(offsets), "part")
        .withColumn("at", F.col("part_offset") + F.col("part_start"))
        .select("doc_id", "ids", "doc_tokens", "at", window.alias("sequence_id"))
        .withColumn("start", begin - first)
        .withColumn("length", F.least(stop, (F.col("sequence_id") + 1) * length) - begin)
        .select(
            "doc_id", "start", "length", "doc_tokens", "sequence_id", (begin % length).alias("offset"),
            F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")).alias("ids"),
        )
    )


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in the packed sequences."""
    return pack_documents(load_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
