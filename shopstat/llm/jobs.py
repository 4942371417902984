"""The text jobs over a folder of tables. Each takes the session and the folder and returns a DataFrame."""

from __future__ import annotations

import os
import uuid
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstat import workspace
from shopstat.llm import bpe, embeddings, importance, link_trust, mixing, pseudonyms, quality_rules, simhash, toxicity, wavelet
from shopstat.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
PAGE_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
SHINGLE_WORDS, FINGERPRINT_BITS = 3, 3
# Set this variable to a secret of your own; without it, pseudonyms can be undone by anyone with this code.
KEY_VARIABLE = "PSEUDONYM_KEY"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_text(folder: str | None = None) -> str:
    """The vocabulary file's content, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def pseudonym_key() -> str:
    """The secret for pseudonyms; without one, a warning and a key that anyone can read here."""
    if KEY_VARIABLE not in os.environ:
        warnings.warn(f"{KEY_VARIABLE} is not set: anyone with this code can undo the pseudonyms", stacklevel=2)
    return os.environ.get(KEY_VARIABLE, "not a secret")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    return bpe.round_trips(_table(spark, folder, "documents"), tokenizer_text())


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The words a training mix takes of each document, with source weights 5, 2, 1 in turn."""
    return mixing.mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), F.col("mix_taken").alias("taken"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of all documents and whether they pass the base rules and the current policy."""
    base, kept = quality_rules.passes("base"), quality_rules.passes("1")
    return quality_rules.rule_ledger(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~base).alias("base_failed"), (base & kept).alias("kept"), "failed",
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as searchable token files in the shared folder, and what the files hold."""
    target = f"{workspace.work_root(spark)}/llm/tokens-{uuid.uuid4().hex}"
    return wavelet.token_shards(_table(spark, folder, "documents"), tokenizer_text(), target)


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their personal data replaced by linked pseudonyms."""
    return pseudonyms.pseudonymized_documents(_table(spark, folder, "documents"), pseudonym_key())


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and the group of near-duplicates each belongs to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), SHINGLE_WORDS, FINGERPRINT_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_selection(spark: SparkSession, folder: str) -> DataFrame:
    """The quality weight of all documents and whether importance resampling keeps them."""
    return importance.Selection(_table(spark, folder, "documents"), _table(spark, folder, "labels")).decisions()


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is of low quality, and, given that, toxic; ``toxic`` marks those that are."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    chain = toxicity.ToxicityChain(docs, labels, ("low_quality", "toxic"))
    return chain.scores(docs).select("doc_id", "p_low_quality", "p_toxic", "toxic")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links of all embeddings with near-duplicates of the same label, and their groups."""
    return embeddings.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page is allowed or blocked, by address rules and the trust of its host."""
    return link_trust.judged_pages(_table(spark, folder, "pages"), spark.createDataFrame(PAGE_RULES, "rule STRING, verdict STRING"))
