"""Exact de-duplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest, one row per distinct text
ever accepted, naming the document that stands for it.  A new batch is reduced
to one candidate per digest, candidates the index already holds drop out in a
sort-merge anti-join, and the rest are appended.  Documents are then decided by
looking their digest up in the index, so running a batch again changes nothing.

Only digests, ids and lengths are shuffled, never texts, and a text that a third
of all rows share is counted in each task before anything moves.  Its rows then
stay where they are: the few most frequent digests are looked up in every task.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.components import saved

HOT_SHARE = 0.001  # share of all rows from which on a text's rows are not brought together
WHITE_SPACE = " \t\n\x0b\x0c\r"


def normalized(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def signatures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``digest`` and ``characters`` of the original text."""
    text = F.col(text_column)
    return docs.select(
        F.col(id_column).alias("doc_id"),
        F.unhex(F.sha2(normalized(text), 256)).alias("digest"),
        F.coalesce(F.length(text), F.lit(0)).cast("long").alias("characters"),
    )


class DigestIndex:
    """The bucketed table of accepted digests.

    ``table`` is a catalog name and ``path`` the folder of its files.  A folder
    that already holds an index is opened, not emptied.
    """

    def __init__(self, spark: SparkSession, table: str, path: str, buckets: int = 64, id_type: str = "bigint"):
        self.spark, self.table = spark, table
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id {id_type}, characters BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, signed: DataFrame) -> None:
        """Append the digests that are new; of equal texts the longest original, then the smallest id, stays."""
        best = F.min(F.struct((-F.col("characters")).alias("order"), F.col("doc_id").isNull().alias("unnamed"), "doc_id"))
        candidates = signed.groupBy("digest").agg(best.alias("best")).select(
            "digest", F.col("best.doc_id").alias("keep_id"), (-F.col("best.order")).alias("characters")
        )
        new = candidates.join(self.rows().select("digest").hint("merge"), "digest", "left_anti")
        new.write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)


def exact_duplicates(docs: DataFrame, index: DigestIndex, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Add the documents to the index and say for each one which document stays.

    Columns: ``doc_id``, ``keep_id``, ``group_size`` (rows of this batch with an
    equal text), ``kept`` and ``text_sha256``.  Rows that repeat an id and a text
    are one document: they give one row and count one by one in ``group_size``.
    Null and empty texts are equal.  Of equally long originals, one without an id
    stays only if the others have none either.  Empty tables give no rows; other columns are ignored.
    """
    signed = saved(signatures(docs, id_column, text_column), "signatures")
    index.add(signed)
    documents = signed.groupBy("digest", "doc_id").agg(F.count(F.lit(1)).alias("rows"))
    sizes = signed.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
    groups = saved(index.rows().select("digest", "keep_id").join(sizes, "digest"), "text-groups")
    least = HOT_SHARE * (groups.agg(F.sum("group_size")).first()[0] or 0)
    # Fewer than 1 / HOT_SHARE texts can hold that share, so they fit into every task.
    hot = F.broadcast(groups.where(F.col("group_size") > least))
    found = documents.join(hot, "digest").unionByName(
        documents.join(F.broadcast(hot.select("digest")), "digest", "left_anti")
        .join(groups.where(F.col("group_size") <= least), "digest")
    )
    return found.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
