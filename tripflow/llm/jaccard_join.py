"""Documents linked by the Jaccard similarity of their word shingles, without missing a link.

Two sets can only be similar if they share one of the first tokens of each, in
an order common to all sets; how many follows from the similarity.  The order
puts rare tokens first, so most sets have nothing but tokens of their own there
and drop out.  Counting every token of the corpus would cost more than it saves:
only tokens with low hashes are counted and come first, the rest follow as they are.

Sets that share such a token form groups, and each group is joined exactly, using
what is known about sets that are alike:

* sets are ordered by size and an index covers only the positions that can be
  similar to a block of them; its lists skip what has been answered already;
* a set that is highly similar to an earlier one starts from the overlaps
  computed for that one and only follows the tokens in which the two differ.

Large groups are dealt to several tasks, so that each pair of sets meets in one
of them.  Shingles and sets are told apart by 64-bit hashes.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.simhash import LOWER, spanning_forest
from tripflow.operators.components import connected_components, saved

LOW_HASH = np.uint64(int(0.3 * 2**64))
BLOCK_SETS = 1024
GROUP_SETS = 1 << 13
GROUP_TOKENS = 1 << 22
BITMAP_WORD_BITS = 18
PART_ROWS = 256


def shingles(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles; one for a text with fewer words."""
    found = (text or b"").translate(LOWER).split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    length = min(words, len(found))
    total = np.full(len(found) - length + 1, length, np.uint64)
    for k in range(length):
        total = (total + hashes[k : k + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(31)
    return np.unique(total * np.uint64(0xD6E8FEB86659FD93))


def _digest(tokens: np.ndarray) -> int | None:
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(tokens.tobytes())).view(np.int64))) if len(tokens) else None


def first_tokens(size, percent: int):
    """How many of a set's first tokens must be looked at: all but those that similar sets can lack."""
    return size - (percent * size + 99) // 100 + 1


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64))


def document_sets(docs: DataFrame, words: int, percent: int, id_column: str, text_column: str) -> DataFrame:
    """Each row's id, set size and digest, with the tokens that may have to be looked at.

    ``low`` holds the tokens with low hashes; ``more`` adds others where those are too few.
    """
    id_type = docs.schema[id_column].dataType.simpleString()

    def compute(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, PART_ROWS):
                part = batch.slice(at, PART_ROWS)
                sets = [shingles(text, words) for text in part.column(1).cast(pa.binary()).to_pylist()]
                cuts = [int(np.searchsorted(tokens, LOW_HASH)) for tokens in sets]
                low = _lists([tokens[:cut] for tokens, cut in zip(sets, cuts)])
                more = _lists([tokens[cut : max(cut, first_tokens(len(tokens), percent) if len(tokens) else 0)] for tokens, cut in zip(sets, cuts)])
                sizes, digests = pa.array([len(s) for s in sets], pa.int64()), pa.array([_digest(s) for s in sets], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), sizes, digests, low, more], ["doc_id", "n", "digest", "low", "more"])

    schema = f"doc_id {id_type}, n long, digest long, low array<long>, more array<long>"
    return docs.select(id_column, text_column).mapInArrow(compute, schema)


def candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """``node`` (a digest) and ``component`` of all distinct sets that may be similar to another one."""
    tokens = sets.select("digest", "n", F.size("low").alias("lows"), F.explode("low").alias("token"))
    shared = tokens.withColumn("df", F.count(F.lit(1)).over(Window.partitionBy("token"))).where("df > 1")
    of_set = Window.partitionBy("digest")
    # Tokens of this set alone come first, then shared ones from rare to common.
    place = F.col("lows") - F.count(F.lit(1)).over(of_set) + F.row_number().over(of_set.orderBy("df", "token"))
    needed = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    first = shared.withColumn("place", place).where(F.col("place") <= needed).select("token", "digest")
    index = first.union(sets.select(F.explode("more").alias("token"), "digest"))
    linked = index.withColumn("smallest", F.min("digest").over(Window.partitionBy("token"))).where("digest <> smallest")
    return connected_components(linked.select("digest", "smallest").distinct())


def _members(lists: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The parts ``lists[start:end]`` one after the other."""
    lengths = ends - starts
    return lists[np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())]


def similar_pairs(sets: list[np.ndarray], percent: int):
    """Yield (i, js) for every set and the later ones similar to it; ``sets`` ascend in size."""
    sizes = np.array([len(s) for s in sets])
    for at in range(0, len(sets), BLOCK_SETS):
        block = min(BLOCK_SETS, len(sets) - at)
        reach = int(np.searchsorted(sizes, sizes[at + block - 1] * 100 // percent, "right"))
        for i, found in _pairs_of_block(sets[at:reach], sizes[at:reach], block, percent):
            yield at + i, at + found


def _pairs_of_block(sets, sizes, block, percent):
    count = len(sets)
    owners = np.repeat(np.arange(count), sizes)
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    lists = owners[np.argsort(tokens, kind="stable")]
    ends = np.cumsum(np.bincount(tokens))
    heads = np.concatenate([[0], ends[:-1]])
    borders = np.concatenate([[0], np.cumsum(sizes)])
    like, answers, waiting = np.full(count, -1), {}, np.zeros(count, np.int64)

    def overlaps(of):
        return np.bincount(_members(lists, heads[of], ends[of]), minlength=count)

    for x in range(block):
        mine = tokens[borders[x] : borders[x + 1]]
        heads[mine] += 1  # every list now begins behind the sets already answered
        y = like[x]
        if y >= 0:
            other = tokens[borders[y] : borders[y + 1]]
            found = answers[y] + overlaps(np.setdiff1d(mine, other, True)) - overlaps(np.setdiff1d(other, mine, True))
            waiting[y] -= 1
            if not waiting[y]:
                del answers[y]
        else:
            found = overlaps(mine)
        common = found[x + 1 :]
        either = sizes[x] + sizes[x + 1 :] - common
        similar = x + 1 + np.flatnonzero(100 * common >= percent * either)
        if len(similar):
            yield x, similar
            # Sets of this block that differ from x in few tokens will start from its answers.
            close = similar[(similar < block) & (2 * (sizes[x] + sizes[similar] - 2 * found[similar]) < sizes[similar])]
            if len(close):
                released, times = np.unique(like[close][like[close] >= 0], return_counts=True)
                waiting[released] -= times
                for old in released[waiting[released] == 0]:
                    del answers[old]
                like[close], waiting[x], answers[x] = x, len(close), found


def similar_links(docs: DataFrame, groups: DataFrame, distinct: DataFrame, words: int, percent: int, text_column: str) -> DataFrame:
    """Edges ``(a, b)`` that connect all similar distinct sets of each group."""
    members = groups.join(distinct.select(F.col("digest").alias("node"), "n"), "node")
    sizes = members.groupBy("component").agg(F.greatest(
        F.ceil(2 * F.count(F.lit(1)) / GROUP_SETS), F.ceil(2 * F.sum("n") / GROUP_TOKENS)
    ).alias("pieces"))
    members = saved(members.join(sizes, "component").select(F.col("node").alias("digest"), "component", "pieces"), "group-members")
    wanted = docs.sparkSession.sparkContext.broadcast(_bitmap(members))

    def read(batches):
        sent = set()  # a set goes out once per task, however many copies the task reads
        for batch in batches:
            for at in range(0, batch.num_rows, PART_ROWS):
                found = {}
                for text in batch.column(0).slice(at, PART_ROWS).cast(pa.binary()).to_pylist():
                    tokens = shingles(text, words)
                    digest = _digest(tokens)
                    if digest is not None and digest not in sent and _in_bitmap(wanted.value, digest):
                        found[digest] = tokens.tobytes()
                sent.update(found)
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.binary())], ["digest", "tokens"])

    def join(batches):
        key, held = None, {}
        for batch in batches:
            for *now, digest, tokens in zip(*(column.to_pylist() for column in batch.columns)):
                if now != key:
                    yield from linked(held)
                    key, held = now, {}
                held[digest] = np.frombuffer(tokens, np.uint64)
        yield from linked(held)

    def linked(held):
        if len(held) > 1:
            names = sorted(held, key=lambda digest: (len(held[digest]), digest))
            pairs = similar_pairs([held[name] for name in names], percent)
            root = spanning_forest(len(names), ((np.full(len(js), i), js) for i, js in pairs))
            names, moved = np.array(names, np.int64), np.flatnonzero(root != np.arange(len(names)))
            yield pa.RecordBatch.from_arrays([pa.array(names[moved]), pa.array(names[root[moved]])], ["a", "b"])

    # Every two pieces of a large group meet in one task.
    piece, pieces = F.pmod(F.xxhash64("digest"), F.col("pieces")), F.col("pieces")
    others = F.filter(F.sequence(F.lit(0).cast("long"), pieces - 1), lambda i: (pieces == 1) | (i != piece))
    meeting = F.transform(others, lambda i: F.struct(F.least(i, piece).alias("i"), F.greatest(i, piece).alias("j")))
    rows = docs.select(text_column).mapInArrow(read, "digest long, tokens binary").join(members, "digest")
    rows = rows.select("component", F.explode(meeting).alias("task"), "digest", "tokens")
    rows = rows.select("component", F.col("task.i").alias("i"), F.col("task.j").alias("j"), "digest", "tokens")
    return rows.repartition("component", "i", "j").sortWithinPartitions("component", "i", "j").mapInArrow(join, "a long, b long")


def _bitmap(members: DataFrame) -> np.ndarray:
    """One bit for the leading bits of each digest: a filter of fixed size that lets all members pass."""
    word = F.shiftrightunsigned("digest", 64 - BITMAP_WORD_BITS)
    bit = F.shiftrightunsigned("digest", 58 - BITMAP_WORD_BITS).bitwiseAND(F.lit(63)).cast("int")
    words = members.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bits"))
    bitmap = np.zeros(1 << BITMAP_WORD_BITS, np.int64)
    for row in words.groupBy("word").agg(F.bit_or("bits")).toLocalIterator():
        bitmap[row[0]] = row[1]
    return bitmap


def _in_bitmap(bitmap: np.ndarray, digest: int) -> bool:
    leading = (digest % (1 << 64)) >> (58 - BITMAP_WORD_BITS)
    return bool(int(bitmap[leading >> 6]) >> (leading & 63) & 1)


def similar_documents(
    docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    Documents are linked when their sets of ``words``-word shingles share at least
    ``percent`` per cent of their union; ``component_id`` is the smallest id
    reachable over links.  A text with fewer words is one shingle; null texts and
    texts without words are linked with nothing.  Rows that repeat an id are each
    returned, and a null id is never the smallest unless its component has no other.
    """
    found = document_sets(docs, words, percent, id_column, text_column)
    signed = saved(found.withColumn("row", F.monotonically_increasing_id()), "document-sets")
    distinct = signed.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.min("row").alias("row"), F.first("n").alias("n")
    )
    distinct = saved(distinct, "distinct-sets")
    groups = candidate_groups(signed.join(distinct.select("row"), "row", "left_semi"), percent)
    links = similar_links(docs, groups, distinct, words, percent, text_column)
    components = connected_components(links).withColumnRenamed("node", "digest")
    named = distinct.join(components, "digest", "left").withColumn("component", F.coalesce("component", "digest"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    by_digest = named.join(smallest, "component").select("digest", "component_id")
    return signed.select("doc_id", F.col("n").alias("n_shingles"), "digest").join(by_digest, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )
