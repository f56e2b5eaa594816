"""Pack tokenised documents into training windows of one fixed length.

Best-fit decreasing: a document longer than a window is first cut into full
windows; what remains is placed, longest piece first, into the open window with
the least room that still takes it.  A segment tree indexed by remaining
capacity finds that window in a few steps.

Each task packs the documents it reads, a bounded buffer at a time, so nothing
is shuffled and no task holds more than the buffer.  Windows that a buffer
leaves poorly filled are reopened with the next one.
"""

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.llm.encoding import encoder_for, shared_vocabulary


class OpenWindows:
    """Open windows by remaining capacity, in a segment tree of window counts."""

    def __init__(self, length: int):
        self.base = 1 << length.bit_length()
        self.counts = [0] * (2 * self.base)
        self.windows: list[list] = [[] for _ in range(length + 1)]

    def _change(self, capacity: int, by: int) -> None:
        node = self.base + capacity
        while node:
            self.counts[node] += by
            node >>= 1

    def add(self, capacity: int, window) -> None:
        self.windows[capacity].append(window)
        self._change(capacity, 1)

    def take_tightest(self, size: int):
        """Remove and return (capacity, window) with the least capacity >= size, or None."""
        node = self.base + size
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node == 1:
                return None
            node += 1
            while node < self.base:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        capacity = node - self.base
        self._change(capacity, -1)
        return capacity, self.windows[capacity].pop()


def best_fit_decreasing(pieces: list[tuple], length: int) -> list[tuple[int, list]]:
    """Windows as (unused capacity, pieces); a piece's first field is its size."""
    tree = OpenWindows(length)
    for piece in sorted(pieces, key=lambda p: p[0], reverse=True):
        capacity, window = tree.take_tightest(piece[0]) or (length, [])
        window.append(piece)
        tree.add(capacity - piece[0], window)
    return [(room, window) for room, group in enumerate(tree.windows) for window in group]


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    length: int = 2048,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
    buffer_tokens: int = 4_000_000,
) -> DataFrame:
    """One row per piece of a document, saying where in which window it lies.

    Columns: the document's id, ``start`` (its ids before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` within the window, and ``ids``
    (the token ids as little-endian unsigned 32-bit integers).  Every document
    ends with ``end_id``.  A null or empty text is that one id.  Repeated rows
    and null ids are packed like any other row; an empty table gives no rows;
    other columns are ignored.  ``sequence_id`` is unique but has gaps.
    """
    vocabulary = shared_vocabulary(docs.sparkSession, vocabulary_path)
    end = end_id.to_bytes(4, "little")
    schema = T.StructType(
        [
            T.StructField(id_column, docs.schema[id_column].dataType),
            *(T.StructField(name, T.LongType()) for name in ("start", "length", "doc_tokens", "sequence_id", "offset")),
            T.StructField("ids", T.BinaryType()),
        ]
    )

    def pack(batches):
        encoder = encoder_for(vocabulary)
        next_id = TaskContext.get().partitionId() << 33
        names = schema.fieldNames()

        def rows(windows):
            nonlocal next_id
            columns = [[] for _ in names]
            for window in windows:
                offset = 0
                for size, doc, start, total, ids in window:
                    for column, value in zip(columns, (doc, start, size, total, next_id, offset, ids)):
                        column.append(value)
                    offset += size
                next_id += 1
            arrow = [id_type] + [pa.int64()] * 5 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, arrow)], names)

        id_type, pool, held = pa.int64(), [], 0
        for batch in batches:
            id_type = batch.schema.field(0).type
            for at in range(0, batch.num_rows, 256):
                part, full = batch.slice(at, 256), []
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = encoder.encode(text) + end
                    total = len(ids) // 4
                    for start in range(0, total, length):
                        piece = ids[4 * start : 4 * (start + length)]
                        size = len(piece) // 4
                        if size == length:
                            full.append([(size, doc, start, total, piece)])
                        else:
                            pool.append((size, doc, start, total, piece))
                            held += size
                if full:
                    yield rows(full)
                if held >= buffer_tokens:
                    windows = best_fit_decreasing(pool, length)
                    # The emptiest few are packed again together with what follows.
                    again = {i for i, (room, _) in enumerate(windows) if room > length // 64 and i >= len(windows) * 3 // 4}
                    yield rows([w for i, (_, w) in enumerate(windows) if i not in again])
                    pool = [piece for i in again for piece in windows[i][1]]
                    held = sum(piece[0] for piece in pool)
        if pool:
            yield rows([window for _, window in best_fit_decreasing(pool, length)])

    return docs.select(id_column, F.col(text_column)).mapInArrow(pack, schema)


def packed_windows(pieces: DataFrame, length: int = 2048, pad_id: int = 0) -> DataFrame:
    """One row per training window: ``sequence_id``, its pieces in order, its padded ``ids``.

    A window's pieces are at most ``length``, so each group is small.
    """
    padding = pad_id.to_bytes(4, "little")
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    joined = F.aggregate("parts", F.lit(b"").cast("binary"), lambda ids, part: F.concat(ids, part["ids"]))
    windows = pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.transform("parts", lambda p: p["length"]).alias("lengths"), joined.alias("ids")
    )
    full = F.lit(padding * length).cast("binary")
    missing = F.lit(4 * length) - F.length("ids")
    return windows.withColumn("ids", F.concat("ids", F.substring(full, F.lit(1), missing)))
