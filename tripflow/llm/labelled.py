"""Bounded samples of labelled texts for fitting classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_column: str, folds: int) -> Column:
    """A document's fold: CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(folds))


def chosen_labels(labels: DataFrame, label: str, per_class: int | dict) -> DataFrame:
    """About ``per_class`` ids of each value of ``label``, chosen by a hash of the id.

    A dictionary gives each value its own number.

    The choice does not depend on how the table is partitioned.  Ids with
    contradicting labels, null ids and null labels are left out.
    """
    clean = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.min(label).alias("label"), F.max(label).alias("other")
    ).where("label = other").select("doc_id", "label")
    counts = {row.label: row["count"] for row in clean.groupBy("label").count().collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    share = F.lit(0.0)
    for value, count in counts.items():
        wanted = per_class.get(value, 0) if isinstance(per_class, dict) else per_class
        share = F.when(F.col("label") == value, F.lit(wanted / count)).otherwise(share)
    return clean.where(place < share * (1 << 20))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int | dict) -> DataFrame:
    """``text`` and ``label`` of the chosen documents.

    The chosen ids number about ``per_class`` per class, so they are broadcast
    and no text is shuffled.
    """
    return docs.select("doc_id", "text").join(F.broadcast(chosen_labels(labels, label, per_class)), "doc_id").select(
        "text", "label"
    )
