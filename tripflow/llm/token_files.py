"""Token-id files with short-document access.

A dataset has two parts under one folder:

* ``dictionary`` - one row: the shared zstandard dictionary, trained on the
  serialized id arrays of a bounded sample of documents, and its SHA-256;
* ``blocks`` - documents in ascending id order, about a megabyte to a row.  A
  row holds the documents' separately compressed frames one after another, the
  offset index into them, token counts and the hash of the dictionary.

One document is read by slicing its frame out of its block and decompressing
just that.  The files are Parquet, so they can lie in any store Spark reaches,
and a lost executor's unfinished files are never part of the dataset.
"""

import hashlib

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.llm.encoding import encoder_for, shared_vocabulary

SAMPLE_DOCUMENTS = 500  # expected number of documents the dictionary is trained on
SAMPLE_CHARACTERS = 100_000  # longer documents are left out of that sample
DICTIONARY_BYTES = 65_536
BLOCK_BYTES = 1 << 20


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A zstandard dictionary for serialized ids; a few samples serve as they are."""
    chunks = [ids[at : at + 4096] for ids in samples for at in range(0, len(ids), 4096)]
    try:
        return zstandard.train_dictionary(size, chunks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(chunks)[-size:].rjust(8, b"\0")


def _sampled_ids(docs: DataFrame, vocabulary, end: bytes) -> list[bytes]:
    total = docs.count()
    every = max(1, total // SAMPLE_DOCUMENTS)
    chosen = docs.where(
        (F.pmod(F.xxhash64("id"), F.lit(every)) == 0) & (F.length("text") <= SAMPLE_CHARACTERS)
    ).select("text")

    def encode(batches):
        encoder = encoder_for(vocabulary)
        for batch in batches:
            ids = [encoder.encode(text) + end for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], ["ids"])

    # Rows that share an id are all chosen together, so the limit bounds the sample.
    return [row.ids for row in chosen.mapInArrow(encode, "ids binary").limit(4 * SAMPLE_DOCUMENTS).collect()]


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary_path: str,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Encode every whole text and write the dataset to the new folder ``path``.

    Each document ends with ``end_id``; a null or empty text is that id alone.
    Null ids come first, rows that repeat an id stay next to each other, other
    columns are ignored, and an empty table gives an empty dataset.
    """
    spark = docs.sparkSession
    vocabulary = shared_vocabulary(spark, vocabulary_path)
    end = end_id.to_bytes(4, "little")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    dictionary = train_dictionary(_sampled_ids(rows, vocabulary, end))
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary))], "sha256 string, dictionary binary").write.parquet(
        f"{path}/dictionary"
    )

    id_type = rows.schema["id"].dataType
    schema = T.StructType.fromDDL(
        f"shard int, tokens_before long, tokens long, ids array<{id_type.simpleString()}>, "
        "counts array<int>, ends array<int>, frames binary, dictionary_sha256 string"
    )

    def encode(batches):
        encoder, shard, before = encoder_for(vocabulary), TaskContext.get().partitionId(), 0
        shared = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared)
        arrow_id = pa.int64()
        ids, counts, ends, frames = [], [], [], bytearray()

        def block():
            columns = [[shard], [before], [sum(counts)], [ids], [counts], [ends], [bytes(frames)], [digest]]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(arrow_id), pa.list_(pa.int32()),
                     pa.list_(pa.int32()), pa.binary(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], schema.fieldNames())

        for batch in batches:
            arrow_id = batch.schema.field(0).type
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    serialized = encoder.encode(text) + end
                    frames += compressor.compress(serialized)
                    ids.append(doc)
                    counts.append(len(serialized) // 4)
                    ends.append(len(frames))
                    if len(frames) >= BLOCK_BYTES:
                        yield block()
                        before += sum(counts)
                        ids, counts, ends, frames = [], [], [], bytearray()
        if ids:
            yield block()

    # The row number spreads rows that share an id over several ranges.
    (
        rows.withColumn("row", F.monotonically_increasing_id())
        .repartitionByRange("id", "row")
        .sortWithinPartitions("id", "row")
        .select("id", "text")
        .mapInArrow(encode, schema)
        .write.parquet(f"{path}/blocks")
    )


def read_token_files(spark: SparkSession, path: str, only: list | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``start``, ``n_tokens`` and its serialized ``ids``.

    ``start`` counts the ids of all documents before it in the dataset.  With
    ``only``, a list of document ids, other documents' frames stay compressed.
    """
    saved = spark.read.parquet(f"{path}/dictionary").first()
    dictionary, digest = bytes(saved.dictionary), saved.sha256
    blocks = spark.read.parquet(f"{path}/blocks")
    id_type = blocks.schema["ids"].dataType.elementType
    schema = T.StructType.fromDDL(
        f"doc_id {id_type.simpleString()}, start long, n_tokens long, ids binary, shard int"
    )

    # One row per written shard, so the table is as small as the list of files.
    shards = blocks.groupBy("shard").agg(F.sum("tokens").alias("tokens"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("shard_start"))

    wanted = None if only is None else set(only)
    chosen = blocks if only is None else blocks.where(
        F.arrays_overlap("ids", F.array(*[F.lit(i).cast(id_type) for i in only])) if only else F.lit(False)
    )

    def decode(batches):
        shared = zstandard.ZstdCompressionDict(dictionary)
        decompressor = zstandard.ZstdDecompressor(dict_data=shared)
        for batch in batches:
            for row in range(batch.num_rows):
                shard, start, ids, counts, ends, frames, made_with = (batch.column(c)[row].as_py() for c in range(7))
                if made_with != digest:
                    raise ValueError(f"block of shard {shard} needs dictionary {made_with}, found {digest}")
                columns, begin = [[], [], [], []], 0
                for doc, count, end in zip(ids, counts, ends):
                    if wanted is None or doc in wanted:
                        serialized = decompressor.decompress(frames[begin:end])
                        for column, value in zip(columns, (doc, start, count, serialized)):
                            column.append(value)
                    start, begin = start + count, end
                arrow = [batch.schema.field(2).type.value_type, pa.int64(), pa.int64(), pa.binary()]
                arrays = [pa.array(c, t) for c, t in zip(columns, arrow)]
                yield pa.RecordBatch.from_arrays(
                    [*arrays, pa.array([shard] * len(columns[0]), pa.int32())], schema.fieldNames()
                )

    fields = ["shard", "tokens_before", "ids", "counts", "ends", "frames", "dictionary_sha256"]
    return (
        chosen.select(*fields).mapInArrow(decode, schema)
        .join(F.broadcast(offsets), "shard")
        .select("doc_id", (F.col("start") + F.col("shard_start")).alias("start"), "n_tokens", "ids")
    )
