"""SimHash near-duplicates: fingerprints that differ in a few bits, linked by a trie self-join.

Fingerprints within ``budget`` bits of each other agree on at least one of
``budget + 1`` blocks of bits, so each distinct fingerprint goes to one group
per block.  A group that is still large is divided again by blocks of the
remaining bits; once 16 bits remain it cannot hold more than 65,536 distinct
fingerprints, so every group is bounded and no link is lost.

Inside a group the sorted fingerprints form a binary trie.  Pairs of nodes are
traversed together from the root, accumulating differing bits, and a pair is
pruned when it exceeds the budget.  A group reports a spanning forest of its
links, never all pairs.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.operators.components import connected_components, saved

BITS = 64
GROUP_LIMIT = 1 << 16
FRONTIER = 1 << 20
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The text's 64-bit SimHash over word shingles, as a signed integer.

    Repeated shingles count each time.  A text with fewer words than a shingle
    is one shingle, and one without words has fingerprint zero.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    digest, join = xxhash.xxh64_digest, b" ".join
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, count, 1 << 15):
        part = words[at : at + (1 << 15) + shingle_words - 1]
        shingles = zip(*(part[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
        hashes = b"".join([digest(join(s), 42) for s in shingles])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (signed long) of every row's whole text."""
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_column].dataType), T.StructField("fingerprint", T.LongType())])

    def compute(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [fingerprint(text, shingle_words) for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.int64())], schema.fieldNames())

    return docs.select(id_column, text_column).mapInArrow(compute, schema)


def trie_links(values: np.ndarray, groups: np.ndarray, budget: int):
    """Yield (i, j) index arrays of all pairs within ``budget`` bits inside each group.

    ``values`` are unsigned 64-bit, distinct and ascending within a group;
    ``groups`` holds the groups' borders.  A node is a range of values that
    share their leading bits.
    """
    low, high = groups[:-1].astype(np.int64), groups[1:].astype(np.int64)
    large = high - low > 1
    low, high = low[large], high[large]
    stack = [(BITS - 1, low, high, low, high, np.zeros(len(low), np.int8))]
    while stack:
        bit, a, a_end, b, b_end, errors = stack.pop()
        if not len(a):
            continue
        if len(a) > FRONTIER:
            half = len(a) // 2
            stack.append((bit, *(x[:half] for x in (a, a_end, b, b_end, errors))))
            stack.append((bit, *(x[half:] for x in (a, a_end, b, b_end, errors))))
            continue
        ones = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        a_mid, b_mid = a_end - ones[a_end] + ones[a], b_end - ones[b_end] + ones[b]
        same = a == b
        parts = [
            (a, a_mid, b, b_mid, errors),
            (a_mid, a_end, b_mid, b_end, errors),
            (a, a_mid, b_mid, b_end, errors + 1),
            tuple(x[~same] for x in (a_mid, a_end, b, b_mid, errors + 1)),
        ]
        a, a_end, b, b_end, errors = (np.concatenate(x) for x in zip(*parts))
        alive = (a < a_end) & (b < b_end) & (errors <= budget) & ~((a == b) & (a_end - a == 1))
        a, a_end, b, b_end, errors = (x[alive] for x in (a, a_end, b, b_end, errors))
        leaves = (a_end - a == 1) & (b_end - b == 1)
        i, j = a[leaves], b[leaves]
        near = np.bitwise_count(values[i] ^ values[j]) <= budget
        yield i[near], j[near]
        if bit:
            stack.append((bit - 1, *(x[~leaves] for x in (a, a_end, b, b_end, errors))))


def spanning_forest(count: int, links) -> np.ndarray:
    """For each of ``count`` items the smallest index it is linked to, directly or not."""
    root = np.arange(count)
    for i, j in links:
        while True:
            x, y = root[i], root[j]
            apart = x != y
            if not apart.any():
                break
            i, j, x, y = i[apart], j[apart], x[apart], y[apart]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(jumped := root[root], root):
                root = jumped
    return root


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _finer(fixed: int, blocks: int) -> list[int]:
    """``fixed`` together with each of ``blocks`` even blocks of the other bits."""
    free = [bit for bit in range(BITS) if not fixed >> bit & 1]
    cuts = [len(free) * k // blocks for k in range(blocks + 1)]
    return [fixed | sum(1 << bit for bit in free[x:y]) for x, y in zip(cuts, cuts[1:])]


def near_links(distinct: DataFrame, budget: int = 3) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct ``fingerprint`` values within ``budget`` bits."""
    spark = distinct.sparkSession
    masks, bounded, rows = [0], [], distinct.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    while masks:
        finer = [(_signed(m), _signed(f)) for m in masks for f in _finer(m, budget + 1)]
        table = F.broadcast(spark.createDataFrame(finer, "mask long, finer long"))
        rows = rows.join(table, "mask").select(
            "fingerprint", F.col("finer").alias("mask"), F.col("fingerprint").bitwiseAND(F.col("finer")).alias("block")
        )
        reached = {f % (1 << BITS) for _, f in finer}
        if len(reached) < len(finer):
            # Different masks can lead to the same finer one; a group holds each fingerprint once.
            rows = rows.distinct()
        masks = [m for m in reached if BITS - m.bit_count() > 16]
        large = rows.groupBy("mask", "block").count().where(F.col("count") > GROUP_LIMIT).select("mask", "block")
        large = saved(large, "large-groups")
        if not masks or large.isEmpty():
            bounded.append(rows)
            break
        bounded.append(rows.join(large, ["mask", "block"], "left_anti"))
        rows = saved(rows.join(large, ["mask", "block"], "left_semi").select("fingerprint", "mask"), "large-group-rows")
    groups = bounded[0]
    for more in bounded[1:]:
        groups = groups.union(more.select(groups.columns))

    def link(batches):
        def forest(masks, blocks, values):
            border = np.flatnonzero((masks[1:] != masks[:-1]) | (blocks[1:] != blocks[:-1])) + 1
            borders = np.concatenate([[0], border, [len(values)]])
            root = spanning_forest(len(values), trie_links(values.view(np.uint64), borders, budget))
            moved = np.flatnonzero(root != np.arange(len(root)))
            return pa.RecordBatch.from_arrays([pa.array(values[moved]), pa.array(values[root[moved]])], ["a", "b"])

        held = None
        for batch in batches:
            new = [batch.column(name).to_numpy() for name in ("mask", "block", "fingerprint")]
            held = new if held is None else [np.concatenate(pair) for pair in zip(held, new)]
            masks, blocks, values = held
            unfinished = (masks == masks[-1]) & (blocks == blocks[-1])
            done = len(values) - int(unfinished.sum())
            if done >= GROUP_LIMIT:
                yield forest(masks[:done], blocks[:done], values[:done])
                held = [x[done:] for x in held]
        if held is not None and len(held[0]):
            yield forest(*held)

    # Unsigned order: fingerprints with the top bit set are negative longs and come last.
    ordered = groups.repartition("mask", "block").sortWithinPartitions("mask", "block", F.col("fingerprint") < 0, "fingerprint")
    return ordered.mapInArrow(link, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, budget: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Documents are linked when their fingerprints differ in at most ``budget``
    bits; ``component_id`` is the smallest id reachable over links.  Documents
    without words share fingerprint zero and are linked like any others.  Rows
    that repeat an id are each returned; a null id is never the smallest unless
    its component has no other.  Empty tables give no rows.
    """
    signed = saved(fingerprints(docs, shingle_words, id_column, text_column), "fingerprints")
    first = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    first = saved(first, "distinct-fingerprints")
    components = connected_components(near_links(first, budget)).withColumnRenamed("node", "fingerprint")
    named = first.join(components, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    by_fingerprint = named.join(smallest, "component").select("fingerprint", "component_id")
    return signed.join(by_fingerprint, "fingerprint").select("doc_id", "fingerprint", "component_id")
