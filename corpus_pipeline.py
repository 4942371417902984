"""A training corpus from raw documents: quality, near-duplicates, personal data, mixture, tokens.

Each stage takes the session, the documents its predecessor left, and the folder of tables. ``run``
writes what a stage returns and reads it again for the next one, so a lost executor or a stopped
run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstat.llm import bpe, jobs, mixing, pseudonyms, simhash
from shopstat.llm.frames import kept_table
from shopstat.llm.importance import Selection
from shopstat.sources.tables import table_path


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that importance resampling selects as like those labelled good."""
    return Selection(docs, spark.read.parquet(table_path(sf_dir, "labels"))).selected(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest ``doc_id``."""
    return simhash.without_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.FINGERPRINT_BITS)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    return pseudonyms.pseudonymized_documents(docs, jobs.pseudonym_key()).drop("n_pseudonyms")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source what its weight gives it; a document taken twice is two rows."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix, from which the text can be decoded again."""
    return bpe.encode_texts(docs, jobs.tokenizer_text())


STAGES = [
    ("quality classifier", select_quality),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("mixture", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = kept_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
