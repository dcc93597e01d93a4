"""The language of each document, by a Bloom filter that answers for all
languages at once.

Each slot of the filter holds one bit per language. The slots of an n-gram,
combined with AND, tell in one look-up every language that uses the n-gram. A
text's bits are counted per language, the share that the filter's false positives
explain is taken out, and the language with the largest rest wins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formshift.llm.words import mix, row_groups, text_bytes
from formshift.sources.tables import load_table

GRAM_BYTES = 4
# An n-gram belongs to a language if it makes up at least this share of the
# language's n-grams, so a language has at most 1 / MIN_SHARE of them.
MIN_SHARE = 1e-5
SLOTS, PROBES = 2**21, 3
UNKNOWN = "und"
# A task passes its counts on when it holds this many different n-grams.
HELD_GRAMS = 2_000_000


def _letters() -> np.ndarray:
    """Bytes with A-Z lower-cased and other ASCII characters as spaces."""
    table = np.full(256, 32, np.uint64)
    table[97:123] = table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    return table


_LETTERS = _letters()


def grams(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of letters of each text as numbers, and each one's text.
    N-grams across a text's end and those of spaces alone are left out."""
    count = len(data) - GRAM_BYTES + 1
    if count < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    codes, packed = _LETTERS[data], np.zeros(count, np.uint64)
    for i in range(GRAM_BYTES):
        packed = (packed << np.uint64(8)) | codes[i : i + count]
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[:count]
    inside = np.arange(count) + GRAM_BYTES <= starts[text + 1]
    inside &= packed != np.uint64(0x20202020)
    return packed[inside], text[inside]


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per language and n-gram, added up over the task."""
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        found, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
        return found, np.bincount(at, np.concatenate([n for _, n in parts])).astype(np.int64)

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, parts in held.items():
            found, n = merged(parts)
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([lang] * len(found), pa.string()), "gram": found.astype(np.int64), "n": n})
        held.clear()

    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), object)
        for lang in sorted(set(langs)):
            data, starts = text_bytes(batch["text"].filter(pa.array(langs == lang)))
            for first, last in row_groups(starts):
                part = starts[first : last + 1]
                found, _ = grams(data[part[0] : part[-1]], part - part[0])
                held.setdefault(lang, []).append(np.unique(found, return_counts=True))
                if len(held[lang]) == 16:
                    held[lang] = [merged(held[lang])]
        if sum(len(g) for parts in held.values() for g, _ in parts) > HELD_GRAMS:
            yield from rows()
    yield from rows()


def _slots(found: np.ndarray) -> list[np.ndarray]:
    return [(mix(found ^ np.uint64(0x5BD1E995 * (i + 1))) % np.uint64(SLOTS)).astype(np.int64) for i in range(PROBES)]


@dataclass
class LanguageFilter:
    """``bits[w, slot]`` holds the bits of languages 64 w to 64 w + 63."""

    languages: list[str]
    bits: np.ndarray

    def false_positives(self) -> np.ndarray:
        """Per language, the chance that an n-gram it lacks seems present."""
        filled = [((self.bits[i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(self.languages))]
        return np.array(filled) ** PROBES

    def shares(self, data: np.ndarray, starts: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """Per text and language, the share of the text's n-grams that the
        language uses, corrected for false positives."""
        found, text = grams(data, starts)
        rows, slots = len(starts) - 1, _slots(found)
        total = np.maximum(np.bincount(text, minlength=rows), 1)
        out = np.zeros((rows, len(self.languages)))
        for word, bits in enumerate(self.bits):
            masks = bits[slots[0]]
            for other in slots[1:]:
                masks &= bits[other]
            for i in range(64 * word, min(64 * word + 64, len(self.languages))):
                hit = (masks >> np.uint64(i % 64)) & np.uint64(1)
                out[:, i] = np.bincount(text, hit, minlength=rows) / total
        return np.clip((out - chance) / np.maximum(1 - chance, 1e-9), 0, 1)


def learn_languages(examples: DataFrame) -> LanguageFilter:
    """Learn from all rows of ``examples(text, lang)`` with both values present.
    The driver receives the n-grams above :data:`MIN_SHARE` only, whose number
    doesn't grow with the corpus."""
    counts = (
        examples.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
        .mapInArrow(_gram_counts, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ).checkpoint()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    common = counts.join(F.broadcast(totals), "lang").where(F.col("n") >= MIN_SHARE * F.col("total")).select("lang", "gram")
    common = common.toArrow()
    names = np.array(common["lang"].to_pylist(), object)
    languages = sorted(set(names))
    bits = np.zeros((max(1, -(-len(languages) // 64)), SLOTS), np.uint64)
    found = common["gram"].to_numpy().astype(np.uint64)
    for i, lang in enumerate(languages):
        for slots in _slots(found[names == lang]):
            bits[i // 64, slots] |= np.uint64(1 << (i % 64))
    return LanguageFilter(languages, bits)


def predict_languages(documents: DataFrame, model: LanguageFilter) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``documents(doc_id, text)``.

    Only the text is looked at, all of it. A null text or one without letters is
    ``und`` with score 0, and so is every text if the model knows no language.
    Equal scores go to the language first in the alphabet.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chance = shared.value.false_positives()
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in batches:
            data, starts = text_bytes(batch["text"])
            best, score = np.full(len(batch), len(names) - 1), np.zeros(len(batch))
            for first, last in row_groups(starts) if len(names) > 1 else ():
                part = starts[first : last + 1]
                shares = shared.value.shares(data[part[0] : part[-1]], part - part[0], chance)
                best[first:last], score[first:last] = shares.argmax(axis=1), shares.max(axis=1)
            letters = pc.fill_null(pc.match_substring_regex(batch["text"], r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best[~letters], score[~letters] = len(names) - 1, 0.0
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names[best], pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """One document in three, by a checksum of its id, takes no part in learning."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents not held out."""
    documents = load_table(spark, folder, "documents")
    found = predict_languages(documents, learn_languages(documents.where(~is_held_out())))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
