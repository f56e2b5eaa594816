"""Phrase collocations: words that occur together more often than their parts suggest.

Words that are frequent enough get numbers, and the numbers of neighbouring
words are packed into one key per phrase.  Each task counts its keys in
counting quotient filters (``quotient_filter``), one per shard of the key range;
the filters of a shard are then merged, and the frequent phrases read back from
them.  A phrase holding a rarer word is rare itself, so leaving those words out
loses nothing.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.quotient_filter import added_up, permuted, read_filter, restored, write_filter
from tripflow.operators.keys import with_file_row_id
from tripflow.session import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BREAKS = ".,;:!?\n\v\f\r"  # a phrase never reaches over these
PREPARED = bytes.maketrans((UPPER + "\t" + BREAKS).encode(), (LOWER + " " + "\n" * len(BREAKS)).encode())
DICTIONARY_WORDS = 1 << 20
TASK_KEYS = 1 << 20
SHARD_KEYS = 1 << 22
LEAST_SHARDS = 128
SEGMENT = 1 << 22


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``word`` and ``count`` of every word; a null language is 'und'."""
    apart = F.translate("text", UPPER + "\t" + BREAKS, LOWER + " " * (1 + len(BREAKS)))
    words = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.explode(F.split(apart, " ")).alias("word"))
    return words.where("word <> ''").groupBy("lang", "word").count()


def _word_ids(text: bytes, numbers: dict) -> np.ndarray:
    """The number of each word, 0 for words without one and for breaks."""
    text, found, at = text.translate(PREPARED).replace(b"\n", b" \n "), [], 0
    while at < len(text):
        cut = text.find(b" ", at + SEGMENT)
        cut = len(text) if cut < 0 else cut
        words = text[at:cut].split(b" ")
        ids = np.fromiter(map(numbers.get, words, repeat(0)), np.int64, len(words))
        found.append(ids[ids >= 0])  # -1 stands for the empty texts between two spaces
        at = cut + 1
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def _numbered(batch: pa.RecordBatch, dictionary: dict) -> list[np.ndarray]:
    """Each text's word numbers by this part of the dictionary, added to those of earlier parts."""
    langs, texts = batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()
    nothing = {b"": -1}
    found = [_word_ids(text or b"", dictionary.get(lang or "und", nothing)) for lang, text in zip(langs, texts)]
    if batch.num_columns > 2:
        found = [ids + np.frombuffer(known, np.int64) for ids, known in zip(found, batch.column(2).to_pylist())]
    return found


def _dictionary(words: DataFrame, first: int, last: int):
    """Part of the frequent words, at most ``DICTIONARY_WORDS``, shared with all tasks."""
    numbers = {}
    for lang, word, number in words.where(F.col("id").between(first, last)).select("lang", "word", "id").toLocalIterator():
        numbers.setdefault(lang, {b"": -1})[word.encode()] = number
    return words.sparkSession.sparkContext.broadcast(numbers)


def _packed(ids: np.ndarray, words: int, bits: int, half: int) -> tuple[np.ndarray, np.ndarray]:
    """Both halves of the key of every run of ``words`` numbered words."""
    starts = len(ids) - words + 1
    whole = np.logical_and.reduce([ids[k : k + starts] > 0 for k in range(words)])
    left, right = np.zeros(whole.sum(), np.uint64), np.zeros(whole.sum(), np.uint64)
    for k in range(words):
        number, offset = ids[k : k + starts][whole].astype(np.uint64), (words - 1 - k) * bits
        if offset < half:
            right |= number << np.uint64(offset)
            left |= number >> np.uint64(half - offset) if half - offset < bits else np.uint64(0)
        else:
            left |= number << np.uint64(offset - half)
    return left, right & ((np.uint64(1) << np.uint64(half)) - np.uint64(1))


def _unpacked(left: np.ndarray, right: np.ndarray, max_words: int, bits: int, half: int) -> np.ndarray:
    """A row of word numbers per key, 0 before shorter phrases."""
    mask, columns = (np.uint64(1) << np.uint64(bits)) - np.uint64(1), []
    for k in range(max_words):
        offset = (max_words - 1 - k) * bits
        if offset >= half:
            number = left >> np.uint64(offset - half)
        else:
            number = right >> np.uint64(offset)
            if half - offset < bits:
                number = number | left << np.uint64(half - offset)
        columns.append((number & mask).astype(np.int64))
    return np.stack(columns, axis=1)


def phrase_counts(docs: DataFrame, words: DataFrame, max_words: int, min_count: int, total: int) -> DataFrame:
    """``ids`` (word numbers, 0 before shorter phrases) and ``a``, the count, of frequent phrases.

    ``words`` numbers the frequent words by ``id`` and ``total`` is the number of
    all word occurrences, from which the number of shards follows.
    """
    spark = docs.sparkSession
    highest = words.agg(F.max("id")).first()[0] or 1
    bits = int(highest).bit_length()
    half = (max_words * bits + 1) // 2
    if half > 63:
        raise ValueError(f"{max_words} words of {bits} bits do not fit a key of 126 bits")
    shards = max(LEAST_SHARDS, int(spark.conf.get("spark.sql.shuffle.partitions")), total * (max_words - 1) // SHARD_KEYS)
    # Words beyond one dictionary are numbered in passes over the texts, each of which adds its part.
    firsts = range(1, highest + 1, DICTIONARY_WORDS)
    docs = docs.select("lang", "text")
    for first in firsts[:-1]:
        docs = saved(docs.mapInArrow(_adding(_dictionary(words, first, first + DICTIONARY_WORDS - 1)),
                                     "lang string, text string, ids binary"), "numbered-words")
    shared = _dictionary(words, firsts[-1], highest)

    def filters(keys):
        left, right = (np.concatenate(part) for part in zip(*keys))
        left, right = permuted(left, right, half)
        left, right, counts = added_up(left, right, np.ones(len(left), np.int64), half)
        # Shards are even slices of the permuted keys, so each is a sorted run.
        shard = (left.astype(np.float64) * (shards / 2.0**half)).astype(np.int64)
        cuts = np.r_[np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]][: len(shard)]), len(shard)]
        made = [write_filter(left[a:b], right[a:b], counts[a:b], half) for a, b in zip(cuts, cuts[1:])]
        return pa.RecordBatch.from_arrays([pa.array(shard[cuts[:-1]], pa.int64()), pa.array(made, pa.binary())], ["shard", "filter"])

    def count(batches):
        keys, held = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                apart = np.zeros(1, np.int64)
                ids = np.concatenate([x for text in _numbered(batch.slice(at, 256), shared.value) for x in (text, apart)])
                for n in range(2, max_words + 1):
                    if len(ids) >= n:
                        keys.append(_packed(ids, n, bits, half))
                        held += len(keys[-1][0])
                if held > TASK_KEYS:
                    yield filters(keys)
                    keys, held = [], 0
        if held:
            yield filters(keys)

    def merge(batches):
        shard, total_keys, waiting, size = None, None, [], 0

        def merged():
            parts = waiting if total_keys is None else [total_keys, *waiting]
            return added_up(*(np.concatenate(p) for p in zip(*parts)), half)

        def frequent():
            left, right, counts = merged()
            kept = counts >= min_count
            ids = _unpacked(*restored(left[kept], right[kept], half), max_words, bits, half)
            offsets = np.arange(len(ids) + 1, dtype=np.int32) * max_words
            return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, ids.ravel()), pa.array(counts[kept])], ["ids", "a"])

        for batch in batches:
            for now, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                if shard is not None and now != shard:
                    yield frequent()
                    total_keys, waiting, size = None, [], 0
                shard = now
                waiting.append(read_filter(data.as_py(), half))
                size += len(waiting[-1][0])
                if size > max(TASK_KEYS, 0 if total_keys is None else len(total_keys[0])):
                    total_keys, waiting, size = merged(), [], 0
        if shard is not None:
            yield frequent()

    sent = docs.mapInArrow(count, "shard long, filter binary")
    return sent.repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(merge, "ids array<long>, a long")


def _adding(shared):
    def add(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = pa.array([x.tobytes() for x in _numbered(part, shared.value)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), ids], ["lang", "text", "ids"])

    return add


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``max_words`` words by how strongly they hold together.

    Texts are lower-cased (A-Z) and split into words at spaces and tabs; a
    phrase stays between punctuation and line ends.  A phrase that occurs ``a``
    times is cut where its parts, of ``l`` and ``r`` occurrences, hold together
    least: ``score`` is a * a / (l * r) in millionths, rounded down.  Phrases that
    mostly occur inside one longer phrase are left out.  A null text has no
    words, a null language is 'und', and repeated rows count each time.
    """
    counts = saved(word_counts(docs), "word-counts")
    totals = counts.groupBy("lang").agg(F.sum("count").alias("n"))
    words = with_file_row_id(saved(counts.where(F.col("count") >= min_count), "frequent-words"), "id")
    total = counts.agg(F.sum("count")).first()[0] or 0
    found = phrase_counts(docs, words, max_words, min_count, total)
    spelled = found
    for k in range(max_words):
        names = words.select(F.col("id").alias("_id"), F.col("word").alias(f"w{k}"), *([F.col("lang")] if k == max_words - 1 else []))
        spelled = spelled.join(names, F.get("ids", F.lit(k)) == F.col("_id"), "left").drop("_id")
    phrase = F.concat_ws(" ", *[f"w{k}" for k in range(max_words)])
    phrases = saved(spelled.select("lang", phrase.alias("phrase"), "a"), "phrases")

    every = phrases.unionByName(words.select("lang", F.col("word").alias("phrase"), F.col("count").alias("a")))
    cuts = phrases.withColumn("words", F.split("phrase", " ")).withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    for name, part in (("l", F.slice("words", 1, F.col("k"))), ("r", F.slice("words", F.col("k") + 1, F.size("words")))):
        parts = every.select("lang", F.col("phrase").alias("_part"), F.col("a").alias(name))
        cuts = cuts.withColumn("_part", F.array_join(part, " ")).join(parts, ["lang", "_part"]).drop("_part")
    # Decimals, since the products may pass 64 bits.
    score = F.expr("(1000000 * CAST(a AS DECIMAL(19,0)) * a) div (CAST(l AS DECIMAL(19,0)) * r)")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")
    )
    inside = phrases.select("lang", F.explode(_parts_of_two_words_or_more("phrase")).alias("phrase"), F.col("a").alias("_longer"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("_longer").alias("_longer"))
    kept = weakest.join(inside, ["lang", "phrase"], "left").where("_longer IS NULL OR 100 * _longer < 50 * a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def _parts_of_two_words_or_more(phrase: str) -> Column:
    """All shorter runs of at least two words inside a phrase."""
    words = F.split(phrase, " ")
    size = F.size(words)

    def runs(length):
        return F.transform(F.sequence(F.lit(1), size - length + 1), lambda at: F.array_join(F.slice(words, at, length), " "))

    lengths = F.when(size > 2, F.sequence(F.lit(2), F.greatest(size - 1, F.lit(2)))).otherwise(F.array().cast("array<int>"))
    return F.flatten(F.transform(lengths, runs))
