"""Secrets in documents, by known shapes and by a battery of randomness tests.

Known shapes are assignments to a name like ``password``, cloud access keys and
long hexadecimal digests. Any other long unbroken string with a digit is tested
for randomness: the smallest usual encoding that has all its characters gives the
alphabet; a runs test and a serial-correlation test turn down strings with a
visible order; a chi-squared test of uniformity tells how unlikely an ordinary
string would spread over the alphabet so evenly. Short strings can't get a low
probability, long ones can. For each length, a false-discovery rate over the whole
corpus sets the probability up to which strings count as secrets.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from math import erfc, log10, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formshift.sources.tables import load_table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
# '=' only pads the end, so a value after an equals sign stands alone.
UNBROKEN = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{18}[A-Za-z0-9+/_=-]{2})[A-Za-z0-9+/_-]+={0,2}")

_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
# Usual encodings, from the smallest alphabet to the largest.
ALPHABETS = (
    _DIGITS + "abcdef",
    _DIGITS + "ABCDEF",
    _LOWER.upper() + "234567",
    _DIGITS + _LOWER,
    _DIGITS + _LOWER.upper(),
    _DIGITS + _LOWER.upper() + _LOWER,
    _DIGITS + _LOWER.upper() + _LOWER + "+/",
    _DIGITS + _LOWER.upper() + _LOWER + "-_",
)
# The chance that two letters of ordinary text are the same.
ORDINARY_REPEAT = 0.065
# A string whose order is this unlikely for a random one isn't random.
ORDER_LEVEL = 0.001
# The share of ordinary strings that may be among the strings found.
FALSE_DISCOVERIES = 0.01
# Probabilities are counted in steps of a tenth of a power of ten.
_STEPS, _MOST = 10, 300
# Strings of at least this many characters share one limit.
LONGEST = 128


def _two_sided(z: float) -> float:
    return erfc(abs(z) / sqrt(2))


def ordinary_probability(string: str) -> float | None:
    """The probability that an ordinary string of this length spreads over its
    encoding's alphabet as evenly as this one; None if the string can't be a secret,
    as it has no digit or no letter, fits no encoding or has a visible order."""
    string = string.rstrip("=")
    chars = set(string)
    alphabet = next((a for a in ALPHABETS if chars <= set(a)), "")
    if not alphabet or chars.isdisjoint(_DIGITS) or chars <= set(_DIGITS):
        return None
    n, size = len(string), len(alphabet)
    values = [alphabet.index(c) for c in string]

    high = [v >= size / 2 for v in values]
    above = sum(high)
    if not 0 < above < n:
        return None
    runs, expected = 1 + sum(a != b for a, b in zip(high, high[1:], strict=False)), 1 + 2 * above * (n - above) / n
    spread = sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    mean = sum(values) / n
    variance = sum((v - mean) ** 2 for v in values)
    serial = sum((a - mean) * (b - mean) for a, b in zip(values, values[1:], strict=False)) / variance
    if min(_two_sided((runs - expected) / spread), _two_sided(serial * sqrt(n))) < ORDER_LEVEL:
        return None

    uneven = size / n * sum(string.count(c) ** 2 for c in chars) - n
    repeat = max(ORDINARY_REPEAT * size, 1.6)
    ordinary = size + repeat * (n - 1) - n
    return 0.5 * erfc((ordinary - uneven) / (repeat * sqrt(2 * (size - 1))) / sqrt(2))


def _length(string: str) -> int:
    return min(LONGEST, len(string.rstrip("=")))


def find_secrets(text: str, limits: dict[int, float]) -> list[tuple[str, int, int]]:
    """Spans ``(kind, start, end)`` by start and kind; ``end`` is exclusive. A
    string is of kind ``random`` if its probability is at most its length's limit."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in ("passw", "secret", "token", "api")):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    for m in UNBROKEN.finditer(text):
        found += [("hex", *h.span()) for h in HEX.finditer(text, *m.span())]
        limit = limits.get(_length(m[0]))
        if limit is not None and (probability := ordinary_probability(m[0])) is not None and probability <= limit:
            found.append(("random", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _level(probability: float) -> int:
    return min(_MOST, int(-log10(max(probability, 1e-300)) * _STEPS))


def _levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        strings = [m[0] for text in batch["text"].to_pylist() for m in UNBROKEN.finditer(text or "")]
        tested = [(_length(s), _level(p)) for s in strings if (p := ordinary_probability(s)) is not None]
        yield pa.RecordBatch.from_pydict({
            "length": pa.array([n for n, _ in tested], pa.int32()), "level": pa.array([v for _, v in tested], pa.int32())})


def discovery_limits(documents: DataFrame) -> dict[int, float]:
    """For each length, the largest probability at which, over all tested strings of
    the corpus, the expected ordinary ones are at most the allowed share of those
    found (Benjamini-Hochberg). How many strings are ordinary is estimated from
    those with a probability over a half, where secrets hardly ever lie (Storey).
    Lengths at which nothing is found are left out. Only counts per length and step
    of probability leave the tasks."""
    rows = documents.select("text").mapInArrow(_levels, "length int, level int").groupBy("length", "level").count().collect()
    half = _level(0.5)
    limits = {}
    for length in {r.length for r in rows}:
        counts = sorted(((r.level, r["count"]) for r in rows if r.length == length), reverse=True)
        total, found = sum(n for _, n in counts), 0
        ordinary = min(total, 2 * (1 + sum(n for level, n in counts if level < half)))
        for level, n in counts:
            found += n
            if 10 ** (-level / _STEPS) * ordinary <= FALSE_DISCOVERIES * found:
                limits[length] = 10 ** (-level / _STEPS)
    return limits


def _scan(limits: dict[int, float]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(text or "", limits)]
                for text in batch["text"].to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], names=["doc_id", "spans"])

    return run


def scan_secrets(documents: DataFrame) -> DataFrame:
    """The secrets of each row of ``documents(doc_id, text)``: ``(doc_id, spans)``
    with ``spans`` an array of ``(kind, start, end)`` in code points. Null and
    empty texts have an empty array."""
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(
        _scan(discovery_limits(rows)), "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def redact(text: str, limits: dict[int, float], mark: str = "[secret]") -> str:
    """The text with every secret, and whatever overlaps it, replaced by ``mark``."""
    parts, at = [], 0
    for _, start, end in find_secrets(text, limits):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(documents: DataFrame) -> DataFrame:
    """All rows and columns of ``documents``, with secrets in ``text`` replaced by
    ``[secret]``. A null text stays null."""
    limits = discovery_limits(documents)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t if t is None else redact(t, limits) for t in batch["text"].to_pylist()]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, batch.schema.field(at).type))

    return documents.mapInArrow(run, documents.schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of the secrets in every document."""
    spans = scan_secrets(load_table(spark, folder, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda a: F.array_join(F.transform(a, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return spans.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
