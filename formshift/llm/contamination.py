"""Benchmark passages inside training documents, found by spaced seeds.

A seed is a mask over consecutive words that looks at some positions and skips
the rest, so a passage with changed words still agrees with the benchmark under
some placement of a mask. Hashes of the masked words of documents and benchmark
items are joined; each hit proposes an alignment of an item with a document, and
the aligned words are then compared one by one. Masks miss short items and those
with many changes, so a few single words of each item propose alignments as well:
those that are rarest in the documents, which keeps such hits few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formshift.session import new_run_path
from formshift.sources.tables import load_table

# 1 looks at the word, 0 skips it.
SEEDS = ("1101100111", "11100101011")
# An alignment counts as a leak if it has a stretch, of any length, in which this
# many words and this share of the stretch agree in place.
MIN_WORDS, MIN_SHARE = 8, 0.5
# In items of at least this many words, the seeds find any three changed words.
# Shorter ones are also found by their rarest words, one more than may change:
# all that a leak may lack, or this many. In a longer one, as many words are looked
# up as make it unlikely that all of them have changed, even if half of the item has.
SHORT_ITEM, MOST_CHANGED, LONG_ITEM_WORDS = 24, 7, 5
# Up to this many benchmark seed hashes (24 bytes each) are sent to every
# executor; a larger benchmark is joined by shuffling both sides.
BROADCAST_SEEDS = 2_000_000


def _written(table: DataFrame, name: str) -> DataFrame:
    path = new_run_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def words(text: Column) -> Column:
    """Lower-case words of letters and digits; null text has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _hashes(words: Column, at: Column, seeds: tuple[str, ...]) -> Column:
    """The hashes of the word at a place and of each seed that begins there and fits."""

    def placed(number: int, seed: str) -> Column:
        looked = [i for i, c in enumerate(seed) if c == "1"]
        return F.when(at + len(seed) <= F.size(words), F.xxhash64(F.lit(number), *(F.get(words, at + i) for i in looked)))

    return F.array(*(placed(n, s) for n, s in enumerate(("1", *seeds))))


def _places(texts: DataFrame, words: str, seeds: tuple[str, ...]) -> DataFrame:
    """``texts`` without ``words``, with a row ``(at, number, hash)`` for each place
    and hash; number 0 is the word itself."""
    others = [c for c in texts.columns if c != words]
    return (
        texts.where(F.size(words) > 0)
        .select(*others, words, F.explode(F.sequence(F.lit(0), F.size(words) - 1)).alias("at"))
        .select(*others, "at", F.posexplode(_hashes(F.col(words), F.col("at"), seeds)).alias("number", "hash"))
        .where("hash IS NOT NULL")
    )


def _rare_words(items: DataFrame, texts: DataFrame) -> DataFrame:
    """``(item_id, item_at)`` for the words of each item that are rarest in the texts."""
    placed = items.where(F.size("item") >= MIN_WORDS).select(
        "item_id", F.size("item").alias("n"), F.posexplode("item").alias("item_at", "word"))
    known = placed.select("word").distinct()
    if known.count() <= BROADCAST_SEEDS:
        known = F.broadcast(known)
    common = texts.select(F.explode("words").alias("word")).join(known, "word").groupBy("word").count()
    order = Window.partitionBy("item_id").orderBy(F.coalesce("count", F.lit(0)), -F.length("word"), "item_at")
    looked_up = F.when(F.col("n") < SHORT_ITEM, F.least(F.col("n") - MIN_WORDS, F.lit(MOST_CHANGED)) + 1).otherwise(LONG_ITEM_WORDS)
    return (
        placed.join(common, "word", "left").withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= looked_up).select("item_id", "item_at")
    )


def _longest_stretch(at: Column) -> Column:
    """The most places of ``at``, sorted and not empty, in a stretch of which they
    make up at least :data:`MIN_SHARE`."""
    dense = lambda n, first, last: n >= MIN_SHARE * (last - first + 1)
    up_to = lambda last, j: F.array_max(F.transform(
        at, lambda first, i: F.when((i <= j) & dense(j - i + 1, first, last), j - i + 1)))
    whole = dense(F.size(at), F.element_at(at, 1), F.element_at(at, -1))
    return F.when(whole, F.size(at)).when(F.size(at) >= MIN_WORDS, F.array_max(F.transform(at, up_to))).otherwise(0)


def _leaks(documents: DataFrame, benchmark: DataFrame, seeds: tuple[str, ...]) -> DataFrame:
    """The rows of :func:`find_leaks`, with a hash of each text."""
    items = benchmark.select("item_id", words(F.col("text")).alias("item")).where(F.col("item_id").isNotNull())
    placed = _places(items, "item", seeds).withColumnRenamed("at", "item_at")
    # Rows without an id, or with a shared one, are told apart by their texts.
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), words(F.col("text")).alias("words"))
    rare = placed.where("number = 0").join(_rare_words(items, texts), ["item_id", "item_at"], "left_semi")
    wanted = placed.where("number > 0").unionByName(rare.select(placed.columns)).drop("number")
    wanted = _written(wanted, "benchmark-seeds")
    if wanted.count() <= BROADCAST_SEEDS:
        wanted = F.broadcast(wanted)
    hits = (
        _places(texts, "words", seeds).join(wanted, "hash")
        .select("doc_id", "text_key", "item_id", (F.col("at") - F.col("item_at")).alias("first_word"))
        .distinct()
    )
    equal = F.filter(
        F.sequence(F.lit(0), F.size("item") - 1),
        lambda i: F.get("item", i) == F.when(F.col("first_word") + i >= 0, F.get("words", F.col("first_word") + i)),
    )
    # An array of one, so that the places are computed once for each alignment.
    stretch = F.filter(F.transform(F.array(equal), _longest_stretch), lambda n: n >= MIN_WORDS)
    same = (F.col("h.text_key") == F.col("t.text_key")) & F.col("h.doc_id").eqNullSafe(F.col("t.doc_id"))
    return (
        hits.join(items, "item_id").alias("h").join(texts.alias("t"), same)
        .select("t.doc_id", "item_id", "first_word", F.size("item").alias("n_words"), F.explode(stretch).alias("n_equal"), "t.text_key")
    )


def find_leaks(documents: DataFrame, benchmark: DataFrame, seeds: tuple[str, ...] = SEEDS) -> DataFrame:
    """Benchmark items that documents contain, allowing for changed words.

    Takes ``documents(doc_id, text)`` and ``benchmark(item_id, text)``; other
    columns are ignored. Returns ``(doc_id, item_id, first_word, n_words,
    n_equal)``: the word of the document at which the item would begin (negative
    if its beginning is cut off), the item's length and the words that agree in
    the longest stretch. A text that holds an item, or parts of it, at several
    places gives a row for each. Null texts and items of fewer than
    :data:`MIN_WORDS` words have no leaks.
    """
    return _leaks(documents, benchmark, seeds).drop("text_key")


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without any benchmark passage, with all their columns. Each row is
    judged by its own text, also if it has no id or shares one."""
    leaks = _leaks(documents.select("doc_id", "text"), benchmark, SEEDS).select(F.col("text_key").alias("_k"), F.col("doc_id").alias("_i")).distinct()
    same = (F.xxhash64(documents["text"]) == F.col("_k")) & documents["doc_id"].eqNullSafe(F.col("_i"))
    return documents.join(leaks, same, "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage in every document."""
    return find_leaks(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))
