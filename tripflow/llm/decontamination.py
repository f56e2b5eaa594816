"""Find benchmark text inside documents by Wu-Manber multi-pattern search over words.

Patterns are the windows of consecutive words of every benchmark item.  A shift
table over blocks of two words says how far the search may jump from the end of
the current position; where it may not, a hash of the window's last words picks
the candidate patterns and a direct comparison confirms them.  Most positions
are never looked at.
"""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.operators.components import saved

# ASCII letters become lower case; other ASCII characters that are not digits separate words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
BENCHMARK_BYTES = 8_000_000  # benchmark text searched for in one pass
RESULT = "n_words long, spans array<struct<begin: int, end: int>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class Patterns:
    """Search tables for patterns that all have ``length`` words."""

    def __init__(self, length: int, windows: dict[tuple, set]):
        self.length, self.block = length, min(2, length)
        self.farthest = length - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.by_suffix: dict[tuple, dict] = defaultdict(dict)
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                block = window[end - self.block : end]
                self.shift[block] = min(length - end, self.shift.get(block, self.farthest))
            self.by_suffix[window[-self.block :]][window] = items

    def search(self, words: list[bytes]):
        """Yield (begin, items) for every occurrence."""
        shift, farthest, length, back = self.shift.get, self.farthest, self.length, self.block
        end, last = length, len(words)
        while end <= last:
            block = tuple(words[end - back : end])
            jump = shift(block, farthest)
            if jump:
                end += jump
                continue
            items = self.by_suffix[block].get(tuple(words[end - length : end]))
            if items:
                yield end - length, items
            end += 1


def compile_patterns(items: list[tuple], window: int) -> list[Patterns]:
    """Tables for each pattern length; an item shorter than ``window`` is one pattern."""
    by_length: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for at in range(len(words) - length + 1 if length else 0):
            by_length[length][tuple(words[at : at + length])].add(item)
    return [Patterns(length, windows) for length, windows in by_length.items()]


def find(patterns: list[Patterns], text: str | None) -> dict:
    """Word count, merged word spans covered by patterns, and the items they come from."""
    words, found, items = words_of(text), [], set()
    for group in patterns:
        for begin, sources in group.search(words):
            found.append((begin, begin + group.length))
            items |= sources
    spans: list[dict] = []
    for begin, end in sorted(found):
        if spans and begin <= spans[-1]["end"]:
            spans[-1]["end"] = max(end, spans[-1]["end"])
        else:
            spans.append({"begin": begin, "end": end})
    return {"n_words": len(words), "spans": spans, "items": sorted(items)}


def _search(shared, text: Column) -> Column:
    kind = pa.struct(
        [
            ("n_words", pa.int64()),
            ("spans", pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))),
            ("items", pa.list_(pa.string())),
        ]
    )

    def search(texts: pa.Array) -> pa.Array:
        key = id(shared)
        if key not in COMPILED:
            COMPILED.clear()
            COMPILED[key] = (shared, compile_patterns(*shared.value))
        return pa.array([find(COMPILED[key][1], text.as_py()) for text in texts], kind)

    return F.arrow_udf(search, RESULT).asNondeterministic()(text)


COMPILED: dict = {}


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    name: str = "contamination",
) -> DataFrame:
    """``docs`` with a struct column ``name``: ``n_words``, hit word ``spans`` and benchmark ``items``.

    Every window of ``window`` consecutive benchmark words is searched for in
    every whole text.  Null texts have no words; items without words or without
    an id are ignored, repeated items count once, and an empty benchmark hits
    nothing.  ``name`` replaces a column of that name.  A benchmark larger than
    ``BENCHMARK_BYTES`` is searched for in several passes, so that what each
    executor holds stays bounded.
    """
    items = benchmark.select(
        F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text")
    ).dropna()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = 1 + size // BENCHMARK_BYTES
    found = docs
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k)
        shared = docs.sparkSession.sparkContext.broadcast(([tuple(row) for row in part.collect()], window))
        if k == 0:
            found = found.withColumn(name, _search(shared, F.col(text_column)))
            continue
        more = saved(found, "searched").withColumn("_more", _search(shared, F.col(text_column)))
        found = more.withColumn(
            name,
            F.struct(
                F.col(f"{name}.n_words").alias("n_words"),
                merged_spans(F.concat(f"{name}.spans", "_more.spans")).alias("spans"),
                F.array_sort(F.array_union(f"{name}.items", "_more.items")).alias("items"),
            ),
        ).drop("_more")
    return found


def merged_spans(spans: Column) -> Column:
    """Overlapping or touching spans joined."""

    def add(done, span):
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["begin"].alias("begin"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(
            (F.size(done) > 0) & (span["begin"] <= last["end"]),
            F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer)),
        ).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<begin:int,end:int>>"), add)


def words_hit(spans: Column) -> Column:
    """Words inside merged spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["begin"])
