"""One job per text operator: each reads the tables it needs from a folder and returns all its rows."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import byte_bpe as bpe
from gridcast.llm import language_id, secret_scan, toxicity
from gridcast.llm import token_counts as counting
from gridcast.llm.centroid_clusters import centroid_clusters
from gridcast.llm.decontamination import contamination
from gridcast.llm.exact_duplicates import exact_duplicates
from gridcast.llm.html_text import extract_text
from gridcast.llm.near_duplicates import near_duplicates
from gridcast.llm.packing import pack_documents
from gridcast.llm.periodic_runs import periodic_runs
from gridcast.llm.pretokens import read_ranks, tokenizer_folder
from gridcast.llm.vector_duplicates import vector_duplicates
from gridcast.sources.tables import read_table

# Texts may be long, so fewer of them than Spark's default travel to Python at once.
ROWS_PER_BATCH = 1000


def text_job(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A job whose session sends texts to Python in batches of ROWS_PER_BATCH rows."""
    @functools.wraps(fn)
    def run(spark: SparkSession, *inputs) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
        return fn(spark, *inputs)

    return run


@text_job
def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document by the 50k byte-level ranks and decode it again; counts and digests of both."""
    ranks = read_ranks(f"{tokenizer_folder()}/byte_bpe_50k.tiktoken")
    return bpe.digest(read_table(spark, folder, "documents"), ranks)


@text_job
def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return counting.token_counts(read_table(spark, folder, "documents"),
                                 f"{tokenizer_folder()}/byte_bpe_50k.json")


@text_job
def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: three-word shingles, similarity of 0.85 or more."""
    return near_duplicates(read_table(spark, folder, "documents"), width=3, percent=85)


@text_job
def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by known form and all spans."""
    return secret_scan.report(read_table(spark, folder, "documents"))


@text_job
def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document occurs in the benchmark, and in which items."""
    marked = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def _remainder(divisor: int) -> Column:
    """By which documents are held out from training: crc32 of the id as text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


@text_job
def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from training."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = _remainder(4) == 2
    model = language_id.train(documents.where(~held_out))
    return language_id.identify(documents.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


@text_job
def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; a third of the labels is held out from training."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = _remainder(3) == 1
    labels = toxicity.drawn(read_table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out))
    model = toxicity.train(documents.join(F.broadcast(labels), "doc_id"))  # TRAINING_TEXTS labels
    scored = toxicity.score(documents.select("doc_id", "text", held_out.alias("held_out")), model)
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"),
                         F.when(F.col("toxicity") >= 0.7, 1).otherwise(0).alias("predicted"))


@text_job
def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every embedding, linked by a cosine of 0.9 or more."""
    return vector_duplicates(read_table(spark, folder, "embeddings"))


@text_job
def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    pages = extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").alias("n_chars"))


@text_job
def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as rows of 2,048 token ids."""
    return pack_documents(read_table(spark, folder, "documents"), f"{tokenizer_folder()}/byte_bpe_50k.tiktoken")


@text_job
def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays of each group of equal texts."""
    return exact_duplicates(read_table(spark, folder, "documents"))


@text_job
def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding of 64 components, after three moves of 16 centroids."""
    return centroid_clusters(read_table(spark, folder, "embeddings"))


@text_job
def repeated_passages(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Runs of repeated words in every document: their number, the one with the most periods, and digests
    of all runs and of the text without the repeats. Texts without runs have nulls for the largest run."""
    found = periodic_runs(documents)
    # Runs come by start, then period, so the first of equal ones stays.
    largest = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), largest.alias("largest"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select("doc_id", "n_runs", "largest.*", F.floor(1000 * F.col("largest.length") / F.col("largest.period"))
             .alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
