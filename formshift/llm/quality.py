"""A quality classifier that learns without labelled documents.

Simple heuristics each vote on a document: good, bad or no opinion. Expectation
maximisation over the patterns of votes estimates how reliable each heuristic is
and, from that, how likely a document with a given pattern is good. These
probabilities serve as labels for a linear scorer on hashed features of the text,
which then judges every document, also where the heuristics have no opinion.
Abusive wording is judged in the same way but apart, since abuse often stands in
otherwise good prose; a document is as good as the worse of the two findings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from formshift.llm import wording
from formshift.llm.wording import Wording, fit_words, read_wording
from formshift.llm.words import mix, row_groups, text_bytes, word_hashes
from formshift.sources.tables import load_table

# Name, measure, good up to, bad from. A document between the two gets no vote.
HEURISTICS = (
    ("symbols", "symbols per visible character", 0.02, 0.08),
    ("symbol endings", "symbols at a word's end, per word", 0.05, 0.20),
    ("marks", "exclamation and question marks per word", 0.05, 0.25),
    ("capitals", "capitals per ASCII letter", 0.10, 0.30),
    ("digits", "digits per visible character", 0.05, 0.30),
    ("repeats", "words equal to the one before", 0.05, 0.20),
    ("stutters", "words equal to both words before", 0.02, 0.10),
    ("separators", "words without a letter or digit", 0.05, 0.20),
    ("word length", "bytes per word over 8", 0.4, 4.0),
)
ALL_HEURISTICS = HEURISTICS + wording.HEURISTICS
FEATURES = 1024
# The scorer is fitted on about this many documents, drawn by a hash of the id.
# All documents count for the heuristics' reliabilities and all are scored.
SAMPLE = 8_000

_VISIBLE, _UPPER, _LETTER, _DIGIT, _SYMBOL, _MARK = (1 << i for i in range(6))


def _kinds() -> np.ndarray:
    kinds = np.zeros(256, np.uint8)
    kinds[33:] = _VISIBLE
    kinds[65:91] |= _UPPER | _LETTER
    kinds[97:123] |= _LETTER
    kinds[48:58] |= _DIGIT
    kinds[list(b"!?")] |= _MARK
    kinds[list(b"#$%&*+/<=>@[\\]^_`{|}~")] |= _SYMBOL
    return kinds


def _shapes() -> np.ndarray:
    """Bytes with all letters of one case, and all digits, alike."""
    shapes = np.arange(256, dtype=np.uint64)
    shapes[97:123] = shapes[128:] = 97
    shapes[65:91], shapes[48:58] = 65, 48
    return shapes


_KIND, _SHAPE = _kinds(), _shapes()


def measures(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The heuristics' measures, a row for each text."""

    def per_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[edges])

    kinds = _KIND[data]
    count = {kind: per_text(kinds & kind != 0, starts) for kind in (_VISIBLE, _UPPER, _LETTER, _DIGIT, _SYMBOL, _MARK)}
    words, at = word_hashes(data, starts)
    n_words = np.maximum(np.diff(at), 1)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))

    def again(distance: int) -> np.ndarray:
        same = np.zeros(len(words), bool)
        same[distance:] = (words[distance:] == words[:-distance]) & (text[distance:] == text[:-distance])
        return same

    # Words without a letter or digit: begins of visible runs that hold none.
    alnum = (kinds & (_LETTER | _DIGIT) != 0) | (data >= 128)
    visible = kinds & _VISIBLE != 0
    begins = np.flatnonzero(visible & ~np.concatenate(([False], visible[:-1])))
    bare = np.zeros(len(data), bool)
    if len(begins):
        bare[begins[np.add.reduceat(alnum.astype(np.int64), begins) == 0]] = True
    ends = (kinds & _SYMBOL != 0) & ~np.concatenate((visible[1:], [False]))[: len(data)]
    seen = np.maximum(count[_VISIBLE], 1)
    return np.column_stack([
        count[_SYMBOL] / seen,
        per_text(ends, starts) / n_words,
        count[_MARK] / n_words,
        count[_UPPER] / np.maximum(count[_LETTER], 1),
        count[_DIGIT] / seen,
        per_text(again(1), at) / n_words,
        per_text(again(1) & again(2), at) / n_words,
        per_text(bare, starts) / n_words,
        np.maximum(count[_VISIBLE] / n_words / 8 - 1, 0),
    ])


def votes(found: np.ndarray) -> np.ndarray:
    """1 for good, 2 for bad, 0 for no opinion."""
    good, bad = np.array([h[2] for h in ALL_HEURISTICS]), np.array([h[3] for h in ALL_HEURISTICS])
    return np.where(found <= good, 1, np.where(found >= bad, 2, 0))


def features(data: np.ndarray, starts: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Hashed counts of three-byte shapes, scaled to length 1, and of the
    measures in steps."""
    rows = len(starts) - 1
    out = np.zeros((rows, FEATURES), np.float32)
    if len(data) > 2:
        codes = _SHAPE[data]
        shape = mix((codes[:-2] << np.uint64(16)) | (codes[1:-1] << np.uint64(8)) | codes[2:]) % np.uint64(FEATURES)
        text = np.repeat(np.arange(rows), np.diff(starts))[:-2]
        inside = np.arange(len(text)) + 3 <= starts[text + 1]
        cells = text[inside] * FEATURES + shape[inside].astype(np.int64)
        out += np.bincount(cells, minlength=rows * FEATURES).reshape(rows, FEATURES)
        out = np.sqrt(out)
        out /= np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)
    steps = np.minimum(found * 20, 20).astype(np.uint64)
    named = mix(steps + np.arange(1, found.shape[1] + 1, dtype=np.uint64) * np.uint64(1000)) % np.uint64(FEATURES)
    np.add.at(out, (np.arange(rows)[:, None], named.astype(np.int64)), np.float32(0.5))
    return out


def learn_reliabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Expectation maximisation: the probability that a document is good, for each
    pattern of votes. It starts from the
    view that one bad sign outweighs any number of good ones, since each heuristic
    looks at one kind of fault only."""
    good, bad = (patterns == 1).sum(axis=1), (patterns == 2).sum(axis=1)
    p_good = np.where(bad > 0, 0.02, np.where(good > 0, 0.98, 0.5))
    for _ in range(rounds):
        logs = []
        for weight in (counts * p_good, counts * (1 - p_good)):
            log = np.full(len(patterns), np.log(weight.sum() + 1))
            for column in patterns.T:
                share = np.bincount(column, weight, minlength=3) + 1
                log += np.log(share / share.sum())[column]
            logs.append(log)
        p_good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return p_good


def fit_scorer(x: np.ndarray, target: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Weights of a logistic regression on soft labels; the last is the bias."""
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    weights, speed = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    for _ in range(rounds if len(x) else 0):
        gradient = x.T @ (1 / (1 + np.exp(-(x @ weights))) - target).astype(np.float32) / len(x) + 1e-5 * weights
        speed = 0.9 * speed - 2.0 * gradient
        weights = weights + speed
    return weights


@dataclass
class _Group:
    """Consecutive texts with the heuristics' measures and what the scorers see."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray
    form: np.ndarray
    wording: Wording

    def codes(self) -> np.ndarray:
        """The pattern of votes on each text as a number."""
        return votes(np.column_stack([self.form, self.wording.found])) @ 3 ** np.arange(len(ALL_HEURISTICS))

    def features(self) -> np.ndarray:
        return features(self.data, self.starts, self.form)


def _groups(texts: pa.Array) -> Iterator[_Group]:
    data, starts = text_bytes(texts)
    for first, last in row_groups(starts):
        part = starts[first : last + 1]
        own, part = data[part[0] : part[-1]], part - part[0]
        yield _Group(first, last, own, part, measures(own, part), read_wording(own, part))


def _pattern_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in _groups(batch["text"]):
            codes, n = np.unique(group.codes(), return_counts=True)
            yield pa.RecordBatch.from_pydict({"pattern": codes.astype(np.int64), "n": n.astype(np.int64)})


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in _groups(batch["text"]):
            words, cuts = group.wording, group.wording.at[1:-1]
            columns = {"x": list(group.features()), "slots": np.split(words.slots.astype(np.int32), cuts), "counts": np.split(words.counts, cuts)}
            yield pa.RecordBatch.from_pydict({
                "pattern": group.codes().astype(np.int64),
                **{name: pa.array([part.tobytes() for part in parts], pa.binary()) for name, parts in columns.items()}})


@dataclass
class QualityModel:
    """Weights of the linear scorers of form, with its bias last, and of wording."""

    weights: np.ndarray
    words: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is good."""
        out = np.zeros(len(texts))
        for group in _groups(texts):
            form = group.features() @ self.weights[:-1] + self.weights[-1]
            margin = np.minimum(form, group.wording.margins(self.words))
            out[group.first : group.last] = 1 / (1 + np.exp(-np.clip(margin, -50, 50)))
        return out


def learn_quality(documents: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Learn from the texts of ``documents(doc_id, text)`` alone.

    The driver receives the number of documents for each pattern of votes (at most
    3 to the number of heuristics) and the features of about ``sample`` documents.
    These are drawn by a hash of id and text, and repeated rows count once, so the
    sample stays as small where ids are null or shared.
    """
    counts = (
        documents.select("text").mapInArrow(_pattern_counts, "pattern long, n long")
        .groupBy("pattern").agg(F.sum("n").alias("n")).toPandas().sort_values("pattern")
    )
    codes, n = counts["pattern"].to_numpy(np.int64), counts["n"].to_numpy(np.float64)
    patterns = codes[:, None] // 3 ** np.arange(len(ALL_HEURISTICS)) % 3
    form, words = np.split(patterns, [len(HEURISTICS)], axis=1)
    share = min(1.0, sample / max(n.sum(), 1))
    drawn = documents.select(F.xxhash64("doc_id", "text", F.lit("sample")).alias("draw"), "text")
    drawn = drawn.where(F.pmod("draw", F.lit(2**31)) < int(share * 2**31)).groupBy("draw").agg(F.first("text").alias("text"))
    rows = drawn.select("text").mapInArrow(_sample_features, "pattern long, x binary, slots binary, counts binary").toArrow()
    x, slots, shares = (b"".join(rows[c].to_pylist()) for c in ("x", "slots", "counts"))
    at = np.concatenate(([0], np.cumsum([len(s) // 4 for s in rows["slots"].to_pylist()], dtype=np.int64)))
    which = np.searchsorted(codes, rows["pattern"].to_numpy())
    return QualityModel(
        fit_scorer(np.frombuffer(x, np.float32).reshape(-1, FEATURES), learn_reliabilities(form, n)[which]),
        fit_words(Wording(np.frombuffer(slots, np.int32), np.frombuffer(shares, np.float32), at), learn_reliabilities(words, n)[which]))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """All rows and columns of ``documents`` with the column ``quality``, the
    probability that the text is good. A null or empty text has quality 0."""
    name = "quality"
    while name in documents.columns:
        name = f"_{name}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            filled = np.diff(text_bytes(batch["text"])[1]) > 0
            found = np.where(filled, model.scores(batch["text"]), 0.0)
            yield batch.append_column(name, pa.array(found))

    return documents.mapInArrow(run, StructType([*documents.schema.fields, StructField(name, DoubleType())]))


def keep_good_documents(documents: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents with a quality of at least ``least``, with their columns."""
    scored = score_quality(documents, learn_quality(documents))
    return scored.where(F.col(scored.columns[-1]) >= least).select(documents.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document and whether it is good enough to keep."""
    documents = load_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(documents, learn_quality(documents))
    return scored.select("doc_id", "quality", (F.col("quality") >= 0.5).alias("kept"))
