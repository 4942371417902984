"""Quality rules as a ledger: every rule is evaluated once, and policies are applied to its failure bits.

``rule_ledger`` reads the texts and stores, for each document, what was measured and one bit for each
rule that it fails. A policy is a set of rules under a version name. Applying a policy, or asking
what it would keep without one of its rules, needs only the bits, never the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstat.llm.frames import raw_bytes, text_slices
from shopstat.llm.words import find_words, hash_runs, hash_words
from shopstat.session import ship_package

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5

MEASURES = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in five-word windows that occur again in the text",
    "n_capitals": "letters A to Z",
    "n_marks": "exclamation and question marks",
    "n_same_words": "words equal to the word before them",
}

# Name of each rule, in the order of its bit, and the condition under which a document fails it.
# Bits are never reused: a new rule goes to the end.
RULES = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "mostly_capitals": "2 * n_capitals > word_chars",
    "many_marks": "10 * n_marks > 3 * n_words",
    "stuttering": "10 * n_same_words > 2 * n_words",
}

POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "1": tuple(RULES),
}


def measure(texts: pa.Array) -> list[np.ndarray]:
    """The measures of each text, in the order of MEASURES."""
    data, offsets = raw_bytes(texts)
    words = find_words(texts)
    counts = words.counts

    def count(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])

    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # a code point is its first byte
    in_words = np.concatenate([[0], np.cumsum(letters[words.ends] - letters[words.starts])])[words.first]
    lines, repeats = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        full = [line for line in text.split(b"\n") if line.strip()]
        lines[i], repeats[i] = len(full), len(full) - len(set(full))
    hashes = hash_words(words)
    text_of = words.text_of
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (text_of[1:] == text_of[:-1])
    runs, at = hash_runs(hashes, words.first, WINDOW_WORDS)
    order = np.lexsort((runs, text_of[at]))
    ordered, owner = runs[order], text_of[at][order]
    equal = (ordered[1:] == ordered[:-1]) & (owner[1:] == owner[:-1])
    twice = np.zeros(len(order) + 1, bool)  # equal to the next run or to the one before
    twice[: len(equal)] |= equal
    twice[1 : len(equal) + 1] |= equal
    again = at[order[twice[:-1]]]
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + WINDOW_WORDS, -1)

    def words_with(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[words.first])

    return [
        counts, np.diff(in_words), count(np.isin(data, list(SYMBOLS))), lines, repeats,
        words_with(np.cumsum(cover[:-1]) > 0), count((data >= 65) & (data <= 90)), count((data == 33) | (data == 63)), words_with(same),
    ]


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measures and ``failed``, a bit for each failed rule, for every document.

    A null or empty text has zero for all measures. Words are compared by 64-bit hashes within their
    own text. Repeated rows each get a row.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(m, pa.int64()) for m in measure(texts))], ["doc_id", *MEASURES])

    measured = docs.select("doc_id", "text").mapInArrow(run, "doc_id LONG, " + ", ".join(f"{m} LONG" for m in MEASURES))
    bits = " | ".join(f"IF({condition}, {1 << bit}L, 0L)" for bit, condition in enumerate(RULES.values()))
    return measured.withColumn("failed", F.expr(bits))


def policy_bits(policy: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str) -> F.Column:
    """True for ledger rows that fail no rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_bits(policy)).cast("long")) == 0


def rule_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of ``policy`` does: one row a rule.

    ``n_failed`` documents fail the rule, ``n_only`` fail no other rule of the policy and so would be
    kept without it. Documents are first counted by their failure bits; only those counts are used.
    """
    bits = policy_bits(policy)
    masks = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(bits).cast("long")).alias("failed")).count()
    rules = ", ".join(f"STRUCT('{rule}' AS rule, {1 << list(RULES).index(rule)}L AS bit)" for rule in POLICIES[policy])
    return (
        masks.select("failed", "count", F.expr(f"INLINE(ARRAY({rules}))"))
        .groupBy("rule").agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("failed") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_only"),
        )
    )
