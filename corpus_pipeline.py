"""From raw documents to packed training windows, one stored stage after another.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All but the
last return the columns of ``documents``.  Rows that repeat an id are judged
one by one, and an empty table passes through every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import jobs
from tripflow.llm.decontamination import with_contamination
from tripflow.llm.exact_dedup import exact_duplicates
from tripflow.llm.packing import pack_documents
from tripflow.llm.simhash import near_duplicates
from tripflow.llm.toxicity import toxicity
from tripflow.operators.components import saved
from tripflow.session import scratch_path

ROW = "_row_of_stage"
ROW_TYPE = "struct<unnamed: boolean, doc_id: bigint, place: bigint>"


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` stored with an identity for each row that sorts by ``doc_id``, nulls last."""
    identity = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").cast("bigint").alias("doc_id"),
        F.monotonically_increasing_id().alias("place"),
    )
    return saved(docs.withColumn(ROW, identity), "stage-rows")


def _only(rows: DataFrame, kept: DataFrame) -> DataFrame:
    places = kept.select(F.col("doc_id.place").alias("_place"))
    return rows.join(places, F.col(f"{ROW}.place") == F.col("_place"), "left_semi").drop(ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half."""
    grammar = jobs.toxicity_grammar(spark, source_dir, docs)
    return docs.withColumn("_toxicity", toxicity(grammar, F.col("text"))).where("_toxicity < 0.5").drop("_toxicity")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each text."""
    rows = _numbered(docs)
    found = exact_duplicates(rows, jobs.new_digest_index(spark, ROW_TYPE), id_column=ROW)
    return _only(rows, found.where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The first document of each near-duplicate component."""
    rows = _numbered(docs)
    found = near_duplicates(rows, shingle_words=3, budget=3, id_column=ROW)
    return _only(rows, found.where("doc_id = component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    found = with_contamination(docs, jobs.table(spark, source_dir, "benchmark"), window=10, name="_contamination")
    return found.where(F.size("_contamination.spans") == 0).drop("_contamination")


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The remaining documents in training windows, with their token ids."""
    return pack_documents(docs, jobs.vocabulary("word_bpe_49k.json"), 2048, end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_duplicates),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = jobs.table(spark, source_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"stage-{name.replace(' ', '-')}")
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
