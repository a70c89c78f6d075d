"""Preparing a corpus for training: from raw documents to token ids, one stage after the other.

Each stage takes the session, the documents that the stage before it kept, and the folder of tables. All
but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import byte_bpe, language_id, secret_scan
from gridcast.llm.decontamination import remove_contaminated
from gridcast.llm.jobs import text_job
from gridcast.llm.near_duplicates import remove_near_duplicates
from gridcast.llm.pretokens import read_ranks, tokenizer_folder
from gridcast.session import scratch_path
from gridcast.sources.tables import read_table


@text_job
def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents whose language can be told, and fill in ``lang`` where it is missing; the rest
    has no text or no letters."""
    model = language_id.train(docs)
    found = language_id.identify(docs, model, language="__language", score="__score")
    rejected = F.col("__language") == language_id.UNKNOWN
    return found.where(~rejected).withColumn("lang", F.coalesce("lang", "__language")).select(docs.columns)


@text_job
def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return remove_near_duplicates(docs, width=5, percent=80)


@text_job
def without_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return remove_contaminated(docs, read_table(spark, folder, "benchmark")).select(docs.columns)


@text_job
def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark and count the characters anew."""
    return secret_scan.redact(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


@text_job
def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its very text."""
    ranks = read_ranks(f"{tokenizer_folder()}/byte_bpe_50k.tiktoken")
    encoded = byte_bpe.round_trip(docs.select("doc_id", "lang", "source", "text"), ranks)
    return encoded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"), "decodes")


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_texts),
    ("secret removal", without_secrets),
    ("byte-level BPE", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to the documents of a folder; each stage's result is stored before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
