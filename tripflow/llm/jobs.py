"""Corpus jobs over a source folder: ``(spark, source_dir) -> DataFrame``.

Each applies one operator with production settings to a whole table of
documents or pages and returns a compact account of the result.
"""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.collocations import collocations
from tripflow.llm.decontamination import with_contamination, words_hit
from tripflow.llm.exact_dedup import DigestIndex, exact_duplicates
from tripflow.llm.jaccard_join import similar_documents
from tripflow.llm.katz import katz_scores
from tripflow.llm.labelled import fold
from tripflow.llm.language import fit_languages, language
from tripflow.llm.packing import pack_documents
from tripflow.llm.quality import fit_quality, quality
from tripflow.llm.simhash import near_duplicates
from tripflow.llm.token_files import read_token_files, write_token_files
from tripflow.llm.toxicity import Grammar, fit_grammar, toxicity
from tripflow.llm.url_templates import judge_urls
from tripflow.llm.whitening import fit_whitening, on_grid, whiten
from tripflow.session import scratch_path

WHITENED = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def new_digest_index(spark: SparkSession, id_type: str = "bigint") -> DigestIndex:
    """An empty index in the shared folder, for a corpus judged on its own."""
    return DigestIndex(spark, f"digests_{uuid.uuid4().hex}", scratch_path(spark, "digest-index"), id_type=id_type)


def pack_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in windows of 2,048 tokens."""
    pieces = pack_documents(table(spark, source_dir, "documents"), vocabulary("word_bpe_49k.json"), 2048, end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def find_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which document stands for each text, ignoring white space."""
    return exact_duplicates(table(spark, source_dir, "documents"), new_digest_index(spark))


def judge_page_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page's url by rule lists and learned templates.

    A page's url ends in the number of the document taken from it, whose labels
    say whether the page was wanted: good and not toxic.
    """
    pages, labels = table(spark, source_dir, "pages"), table(spark, source_dir, "labels")
    number = F.regexp_extract("url", r"/(\d{1,18})(?:\.html)?/?(?:[?#].*)?$", 1)
    known = pages.select("page_id", number.try_cast("bigint").alias("doc_id"))
    wanted = known.join(labels, "doc_id").select("page_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("wanted"))
    return judge_urls(pages, wanted, URL_RULES)


def find_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's SimHash and the near-duplicate component it belongs to."""
    found = near_duplicates(table(spark, source_dir, "documents"), shingle_words=3, budget=3)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's language, learned from two thirds of the documents."""
    docs = table(spark, source_dir, "documents").withColumn("held_out", fold("doc_id", 3) == 1)
    model = fit_languages(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def encode_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the corpus as compressed token ids and account for what the files hold."""
    path = scratch_path(spark, "token-files")
    write_token_files(table(spark, source_dir, "documents"), path, vocabulary("byte_bpe_50k.json"), end_id=0)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's quality, learned from positives and unlabelled text."""
    docs = table(spark, source_dir, "documents").withColumn("held_out", fold("doc_id", 3) == 1)
    labels = table(spark, source_dir, "labels").where(fold("doc_id", 3) != 1)
    model = fit_quality(docs.where(~F.col("held_out")), labels)
    found = docs.select("doc_id", "held_out", quality(model, F.col("text")).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def find_benchmark_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document lie inside benchmark windows, and of which items."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    found = with_contamination(docs, table(spark, source_dir, "benchmark"), window=10)
    found = found.select("doc_id", "contamination.*").withColumn("n_hit", words_hit(F.col("spans")))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def score_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's log probability under a model of six sevenths of the corpus."""
    docs = table(spark, source_dir, "documents").withColumn("held_out", F.coalesce(fold("doc_id", 7) == 2, F.lit(False)))
    return katz_scores(docs)


def toxicity_grammar(spark: SparkSession, source_dir: str, docs: DataFrame) -> Grammar:
    """The grammar learned from four fifths of the labelled documents."""
    return fit_grammar(docs, table(spark, source_dir, "labels").where(fold("doc_id", 5) != 0))


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's probability of being toxic."""
    docs = table(spark, source_dir, "documents")
    grammar = toxicity_grammar(spark, source_dir, docs)
    found = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), toxicity(grammar, F.col("text")).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def whiten_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each embedding on the 16 leading components of all distinct ones, scaled to unit variance."""
    vectors = on_grid(table(spark, source_dir, "embeddings"), "vec_id", "embedding")
    model = fit_whitening(vectors)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], WHITENED)
    explained = F.array(*[F.lit(float(e)) for e in model.explained])
    rows = whiten(vectors, model).select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        "deviation", "whitened", F.get(explained, F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def mine_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 phrases of each language that hold together most."""
    return collocations(table(spark, source_dir, "documents"), max_words=3, min_count=10, top=2000)


def join_similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents linked by sharing four fifths of their five-word shingles."""
    return similar_documents(table(spark, source_dir, "documents"), words=5, percent=80)
