"""Language-model scores from a Katz backoff model of the whole training corpus.

A word seen after its predecessor gets its Good-Turing discounted share of what
follows that predecessor; an unseen pair backs off to the word's own discounted
share, weighted so that all probabilities after a predecessor sum to one.  Words
never seen in training count as one type.

Texts are cut into chunks of about half a million tokens.  A chunk names each
distinct word and word pair once, and these lists, not tokens, are shuffled to
the partitioned count tables, which send counts or probabilities back in the
order asked:

1. ``chunks``: every document's tokens as numbers into its chunk's word list;
2. ``words``: each word's global count and number;
3. ``pairs``: each pair's log probability given the global pair counts;
4. sums per document.

A predecessor that is very frequent is spread over several parts of the pair
table, and its sums are added up before its backoff weight is taken.
"""

import math
import uuid

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.llm.simhash import LOWER
from tripflow.operators.components import saved
from tripflow.session import scratch_path

CHUNK_TOKENS = 500_000
PART_ENTRIES = 1_000_000  # tokens for each part of a count table
BEGIN, END = b"", b" "  # neither can be a word
KATZ_LIMIT = 5  # higher counts are reliable and stay undiscounted
BEGIN_KEY = np.uint64(xxhash.xxh64_intdigest(BEGIN))


def packed(numbers: np.ndarray) -> bytes:
    """An array by significance of its bytes, compressed."""
    width = numbers.dtype.itemsize
    planes = np.ascontiguousarray(np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, width).T)
    return zstandard.compress(planes.tobytes(), 1)


def unpacked(data: bytes, kind) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """The share of its count that an item seen r = 0 .. KATZ_LIMIT times keeps.

    ``counts_of_counts[r]`` items were seen r times.  Where the Good-Turing
    estimates are out of order, as in tiny tables, a fixed discount replaces them.
    """
    n, k = counts_of_counts.astype(float), KATZ_LIMIT
    keep, r = np.ones(k + 1), np.arange(1, k + 1)
    if n[1] > 0:
        with np.errstate(all="ignore"):
            common = (k + 1) * n[k + 1] / n[1]
            turing = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common)
        fixed = 1 - n[1] / (n[1] + 2 * n[2] + 1) / r
        keep[1:] = turing if np.all((turing > 0) & (turing < 1)) else fixed
    return keep


def discounted(counts: np.ndarray, keep: np.ndarray) -> np.ndarray:
    return counts * keep[np.where(counts > KATZ_LIMIT, 0, counts)]


def histogram(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, KATZ_LIMIT + 2), minlength=KATZ_LIMIT + 3)


class Unigrams:
    """Discounted word shares; ``share(0)`` is that of all unknown words together."""

    def __init__(self, tokens: int, counts_of_counts: np.ndarray):
        self.tokens, self.keep = max(tokens, 1), discounts(counts_of_counts)
        r = np.arange(1, KATZ_LIMIT + 1)
        lost = float((counts_of_counts[r] * r * (1 - self.keep[r])).sum())
        self.unknown = max(lost, 1.0) / (self.tokens - lost + max(lost, 1.0)) if tokens else 1.0
        self.scale = (1 - self.unknown) / max(self.tokens - lost, 1e-9)

    def share(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, discounted(counts, self.keep) * self.scale, self.unknown)


def chunked(docs: DataFrame, held_out: str) -> DataFrame:
    """Chunks of documents with their tokens as positions in a list of word hashes, ``BEGIN`` first."""
    schema = T.StructType.fromDDL(
        f"chunk long, docs array<{docs.schema['doc_id'].dataType.simpleString()}>, held_out array<boolean>, "
        "sizes array<long>, tokens binary, words binary, counts binary"
    )

    def cut(batches):
        number, kind = TaskContext.get().partitionId() << 33, pa.int64()
        docs, held, sizes, tokens, index, gathered = [], [], [], [], {BEGIN: 0, END: 1}, 0

        def chunk():
            nonlocal number
            flat = np.concatenate(tokens)
            keys = np.fromiter(map(xxhash.xxh64_intdigest, index), np.uint64, len(index))
            learned = np.repeat(~np.array(held), sizes)
            counts = np.bincount(flat[learned], minlength=len(index)).astype(np.uint32)
            counts[0] = len(held) - sum(held)
            row = [[number], [docs], [held], [sizes], [packed(flat)], [packed(keys)], [packed(counts)]]
            types = [pa.int64(), pa.list_(kind), pa.list_(pa.bool_()), pa.list_(pa.int64()), *[pa.binary()] * 3]
            number += 1
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(row, types)], schema.fieldNames())

        for batch in batches:
            kind = batch.schema.field(0).type
            for at in range(0, batch.num_rows, 256):
                for doc, text, out in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns)):
                    words = (text or "").encode().translate(LOWER).split()
                    words.append(END)
                    tokens.append(np.fromiter((index.setdefault(w, len(index)) for w in words), np.uint32, len(words)))
                    docs.append(doc)
                    held.append(bool(out))
                    sizes.append(len(words))
                    gathered += len(words)
                    if gathered >= CHUNK_TOKENS:
                        yield chunk()
                        docs, held, sizes, tokens, index, gathered = [], [], [], [], {BEGIN: 0, END: 1}, 0
        if docs:
            yield chunk()

    return docs.select("doc_id", "text", held_out).mapInArrow(cut, schema)


def _parts(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part of each hash, in ascending order of the hashes."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _rows(columns: list, types: list, names: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def word_table(chunks: DataFrame, parts: int) -> DataFrame:
    """For every chunk and part: global ``counts`` and ``numbers`` of the chunk's words, in its order.

    Rows with a null chunk sum up a part: tokens, types, counts of counts and
    its most frequent words.
    """

    def ask(batches):
        for batch in batches:
            for row in one_by_one(batch):
                chunk, keys = row["chunk"], unpacked(row["words"], np.uint64)
                order = np.argsort(keys)
                keys, counts = keys[order], unpacked(row["counts"], np.uint32)[order]
                borders = np.searchsorted(_parts(keys, parts), np.arange(parts + 1))
                cut = [(p, x, y) for p, (x, y) in enumerate(zip(borders, borders[1:])) if x < y]
                yield _rows(
                    [[p for p, _, _ in cut], [chunk] * len(cut), [packed(keys[x:y]) for _, x, y in cut],
                     [packed(counts[x:y]) for _, x, y in cut]],
                    [pa.int64(), pa.int64(), pa.binary(), pa.binary()], ["part", "chunk", "words", "counts"],
                )

    def answer(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        asked = [unpacked(x, np.uint64) for x in table["words"].to_pylist()]
        given = np.concatenate([unpacked(x, np.uint32) for x in table["counts"].to_pylist()])
        keys, place = np.unique(np.concatenate(asked), return_inverse=True)
        counts = np.bincount(place, given, len(keys)).astype(np.int64)
        ranks = np.empty(len(keys), np.int64)
        ranks[np.argsort(-counts, kind="stable")] = np.arange(1, len(keys) + 1)
        numbers = np.where(counts > 0, ranks * parts + part, 0)
        real = counts[(keys != BEGIN_KEY) & (counts > 0)]
        frequent = np.argsort(-counts)[:64]
        borders = np.cumsum([0, *map(len, asked)])
        sums = [int(real.sum()), len(real), *histogram(real).tolist()]
        often = np.column_stack([numbers[frequent], counts[frequent]]).ravel().tolist()
        rows = [
            [*table["chunk"].to_pylist(), None], [part] * (len(asked) + 1),
            [*(packed(counts[place[x:y]]) for x, y in zip(borders, borders[1:])), None],
            [*(packed(numbers[place[x:y]]) for x, y in zip(borders, borders[1:])), None],
            [None] * len(asked) + [sums + often],
        ]
        types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
        return pa.Table.from_batches([_rows(rows, types, ["chunk", "part", "counts", "numbers", "sums"])])

    asked = chunks.select("chunk", "words", "counts").mapInArrow(ask, "part long, chunk long, words binary, counts binary")
    return asked.groupBy("part").applyInArrow(answer, "chunk long, part long, counts binary, numbers binary, sums array<long>")


def one_by_one(batch: pa.RecordBatch):
    """A batch's rows as dictionaries, only one of them copied at a time."""
    for at in range(batch.num_rows):
        yield batch.slice(at, 1).to_pylist()[0]


class ChunkPairs:
    """A chunk's distinct word pairs in the order of the pair table's parts."""

    def __init__(self, row: dict, parts: int, spread: dict[int, int]):
        answers = sorted(row["answers"], key=lambda a: a["part"])
        order = np.argsort(unpacked(row["words"], np.uint64))
        counts, numbers = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
        counts[order] = np.concatenate([unpacked(a["counts"], np.int64) for a in answers])
        numbers[order] = np.concatenate([unpacked(a["numbers"], np.int64) for a in answers])
        tokens, sizes = unpacked(row["tokens"], np.uint32).astype(np.int64), np.array(row["sizes"])
        self.first = np.cumsum(sizes) - sizes
        before = np.roll(tokens, 1)
        before[self.first] = 0
        self.counts, held = counts[tokens], np.repeat(np.array(row["held_out"]), sizes)
        # An unknown predecessor tells nothing, and unknown words are one type.
        self.asks = counts[before] > 0
        word = np.where(self.counts > 0, tokens, len(order))
        pairs, place = np.unique((before << 32 | word)[self.asks], return_inverse=True)
        learned = np.bincount(place, ~held[self.asks], len(pairs)).astype(np.int64)
        before, word = pairs >> 32, pairs & 0xFFFFFFFF
        numbers, counts = np.append(numbers, 0), np.append(counts, 0)
        part = (numbers[before] * 0x9E3779B1 >> 7) % parts
        width = aligned(spread, numbers[before], 1)
        part = (part + (numbers[word] * 0x85EBCA6B >> 7) % width) % parts
        by_part = np.argsort(part.astype(np.uint16) if parts < 1 << 16 else part, kind="stable")
        before, word, self.learned, self.part = before[by_part], word[by_part], learned[by_part], part[by_part]
        self.before, self.word = numbers[before], numbers[word]
        self.before_counts, self.word_counts = counts[before], counts[word]
        moved = np.empty(len(by_part), np.int64)
        moved[by_part] = np.arange(len(by_part))
        self.place = moved[place]


def aligned(values: dict, numbers: np.ndarray, default) -> np.ndarray:
    """``values[n]`` for every n in ``numbers``, or ``default``."""
    result = np.full(len(numbers), default)
    if values:
        keys = np.array(sorted(values))
        place = np.minimum(np.searchsorted(keys, numbers), len(keys) - 1)
        found = keys[place] == numbers
        result[found] = np.array([values[k] for k in keys.tolist()])[place[found]]
    return result


def pair_table(chunks: DataFrame, parts: int, spread: dict[int, int], unigrams: Unigrams) -> DataFrame:
    """For every chunk and part the natural ``logs`` of the chunk's pair probabilities, in its order.

    For predecessors in ``spread`` unseen pairs are NaN, and rows with a null
    chunk hold the sums that their backoff weights need.
    """
    names = ["part", "chunk", "pairs", "before", "word", "before_count", "word_count", "learned"]

    def ask(batches):
        for batch in batches:
            for row in one_by_one(batch):
                own = ChunkPairs(row, parts, spread)
                borders = np.searchsorted(own.part, np.arange(parts + 1))
                cut = [(p, slice(int(x), int(y))) for p, (x, y) in enumerate(zip(borders, borders[1:])) if x < y]
                columns = [own.before, own.word, own.before_counts, own.word_counts, own.learned]
                yield _rows(
                    [[p for p, _ in cut], [row["chunk"]] * len(cut), [of.stop - of.start for _, of in cut], *([packed(c[of]) for _, of in cut] for c in columns)],
                    [*[pa.int64()] * 3, *[pa.binary()] * 5], names,
                )

    def answer(table: pa.Table) -> pa.Table:
        before, word, before_count, word_count, learned = (
            np.concatenate([unpacked(x, np.int64) for x in table[name].to_pylist()]) for name in names[3:]
        )
        sizes = table["pairs"].to_pylist()
        order = np.lexsort((word, before))
        b, w = before[order], word[order]
        new = np.ones(len(b), bool)
        new[1:] = (b[1:] != b[:-1]) | (w[1:] != w[:-1])
        group = np.cumsum(new) - 1
        counts = np.bincount(group, learned[order]).astype(np.int64)
        b, total, own = b[new], before_count[order][new], unigrams.share(word_count[order][new])
        share = discounted(counts, discounts(histogram(counts[counts > 0]))) / total
        starts = np.flatnonzero(np.concatenate([[True], b[1:] != b[:-1]]))
        context = np.cumsum(np.concatenate([[0], (b[1:] != b[:-1]).astype(np.int64)]))
        seen = np.add.reduceat(share, starts)
        seen_own = np.add.reduceat(np.where(counts > 0, own, 0), starts)
        scale, back = backoff(seen, seen_own, total[starts])
        wide = np.isin(b[starts], list(spread))
        scale[wide], back[wide] = 1, np.nan
        with np.errstate(divide="ignore"):
            logs = np.log(np.where(counts > 0, share * scale[context], back[context] * own)).astype(np.float32)
        result = np.empty(len(order), np.float32)
        result[order] = logs[group]
        borders = np.cumsum([0, *sizes])
        sums = np.column_stack([b[starts], total[starts], seen, seen_own])[wide].ravel().tolist()
        part = table["part"][0].as_py()
        rows = [[*table["chunk"].to_pylist(), None], [part] * (len(sizes) + 1),
                [*(packed(result[x:y]) for x, y in zip(borders, borders[1:])), None], [None] * len(sizes) + [sums]]
        types = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.float64())]
        return pa.Table.from_batches([_rows(rows, types, ["chunk", "part", "logs", "sums"])])

    binaries = ", ".join(f"{name} binary" for name in names[3:])
    asked = chunks.mapInArrow(ask, f"part long, chunk long, pairs long, {binaries}")
    return asked.groupBy("part").applyInArrow(answer, "chunk long, part long, logs binary, sums array<double>")


def backoff(seen: np.ndarray, seen_own: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A scale for seen pairs and the weight of unseen ones, so that all sum to one.

    Where discounting leaves less than one occurrence's share for unseen words,
    seen pairs make room for it.
    """
    room = np.maximum(1 - seen, 1 / (total + 1))
    return np.where(seen > 0, (1 - room) / np.maximum(seen, 1e-300), 1.0), np.where(seen > 0, room, 1.0) / np.maximum(1 - seen_own, 1e-12)


def bucketed(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """``df`` stored by ``key`` in the shared folder, so that joins on it leave it in place."""
    name = f"by_{key}_{uuid.uuid4().hex}"
    path = scratch_path(df.sparkSession, name)
    df.write.bucketBy(min(max(buckets, 1), 50_000), key).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def katz_scores(docs: DataFrame, held_out: str = "held_out") -> DataFrame:
    """Score every row's whole text by a model of the rows where ``held_out`` is false.

    Columns: ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known``,
    ``train_tokens``, ``base_score`` (add-one unigram) and ``score``, both log10.
    Null texts are empty: only the end is scored.  Repeated rows are scored and
    counted each; a null ``held_out`` is false; other columns are ignored; an
    empty table gives no rows, and without training rows every token is unknown.
    """
    # With fewer buckets than shuffle partitions, a join would deal the buckets out again.
    buckets = max(docs.rdd.getNumPartitions(), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    chunks = bucketed(chunked(docs, held_out), "chunk", buckets)
    everything = chunks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    parts = 1 + everything // PART_ENTRIES
    words = saved(word_table(chunks, parts), "word-counts")
    sums = [row.sums for row in words.where("chunk IS NULL").select("sums").collect()]
    width = 2 + KATZ_LIMIT + 3
    totals = np.sum([row[:width] for row in sums], axis=0) if sums else np.zeros(width, np.int64)
    tokens, types = int(totals[0]), int(totals[1])
    unigrams = Unigrams(tokens, totals[2:])
    fair = max(1, everything // (4 * parts))
    often = [(n, c) for row in sums for n, c in zip(row[width::2], row[width + 1 :: 2])]
    spread = {n: min(parts, 1 + c // fair) for n, c in often if n and c > fair}

    answers = words.where("chunk IS NOT NULL").groupBy("chunk").agg(
        F.collect_list(F.struct("part", "counts", "numbers")).alias("answers")
    )
    known = chunks.drop("counts").join(answers, "chunk")
    pairs = saved(pair_table(known.drop("docs"), parts, spread, unigrams), "pair-logs")
    wide: dict[int, np.ndarray] = {}
    for row in pairs.where("chunk IS NULL").select("sums").collect():
        for number, total, seen, seen_own in zip(*[iter(row.sums)] * 4):
            wide[int(number)] = wide.get(int(number), np.zeros(3)) + [0, seen, seen_own]
            wide[int(number)][0] = total
    weights = {n: backoff(seen, seen_own, total) for n, (total, seen, seen_own) in wide.items()}
    scales, backs = ({n: math.log(w[i]) for n, w in weights.items()} for i in (0, 1))
    logs = pairs.where("chunk IS NOT NULL").groupBy("chunk").agg(F.collect_list(F.struct("part", "logs")).alias("logs"))
    schema = T.StructType.fromDDL(
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, "
        "train_tokens long, base_score double, score double"
    )

    def score(batches):
        for batch in batches:
            kind = batch.schema.field("docs").type.value_type
            for row in one_by_one(batch):
                own = ChunkPairs(row, parts, spread)
                found = sorted(row["logs"] or [], key=lambda a: a["part"])
                values = np.concatenate([np.zeros(0), *(unpacked(a["logs"], np.float32) for a in found)])
                unseen = np.isnan(values)
                values += aligned(scales, own.before, 0.0)
                rest = aligned(backs, own.before[unseen], 0.0)
                values[unseen] = rest + np.log(unigrams.share(own.word_counts[unseen]))
                log = np.log(unigrams.share(own.counts))
                log[own.asks] = values[own.place]
                base = np.log10((own.counts + 1) / (tokens + types + 1))
                columns = [
                    row["docs"], row["held_out"], row["sizes"],
                    np.add.reduceat((own.counts > 0).astype(np.int64), own.first), [tokens] * len(own.first),
                    np.add.reduceat(base, own.first), np.add.reduceat(log, own.first) / math.log(10),
                ]
                types_ = [kind, pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
                yield _rows(columns, types_, schema.fieldNames())

    return known.join(logs, "chunk", "left").mapInArrow(score, schema)
