"""Quality selection by importance resampling with hashed n-gram models.

Two generative models count hashed n-grams: one over all documents, one over those labelled good. A
document's weight is the ratio of its likelihoods under the two, stated for a text of a standard
length so that long and short texts compare. Gumbel noise from a seed is added to the logarithm of the
weight, and the documents with the highest sums are a weighted sample without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstat.llm.frames import kept_table, raw_bytes, spread, text_slices, text_sums
from shopstat.llm.words import find_words, hash_words, mix
from shopstat.session import ship_package

BUCKET_BITS = 16
# After the hashed n-grams come two entries: a word that repeats the one before it, and one that doesn't.
ENTRIES = (1 << BUCKET_BITS) + 2
NGRAM_BYTES = 2
# N-grams of the text for which weights are stated.
STANDARD_LENGTH = 1_000
# Rounds of counting by which the lowest selected sum is found, and the bins of each.
RANK_ROUNDS, RANK_BINS = 6, 4_096


def features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Model entries of all texts, text by text, and where each text begins and ends in them: n-grams, then words."""
    data, offsets = raw_bytes(texts)
    n = max(0, len(data) - NGRAM_BYTES + 1)
    code = np.zeros(n, np.uint64)
    for k in range(NGRAM_BYTES):
        code = code * np.uint64(256) + data[k : k + n]
    lengths = np.maximum(np.diff(offsets) - NGRAM_BYTES + 1, 0)
    grams = (mix(code[spread(offsets[:-1], lengths)]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
    words = find_words(texts)
    hashes, owner = hash_words(words), words.text_of
    follows = np.flatnonzero(owner[1:] == owner[:-1])
    repeats = np.where(hashes[follows + 1] == hashes[follows], ENTRIES - 2, ENTRIES - 1)
    begin = np.searchsorted(owner[follows], np.arange(len(texts) + 1))
    return [(grams, np.concatenate([[0], np.cumsum(lengths)])), (repeats, begin)]


def labelled_sample(labels: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` labelled documents, chosen by a hash of ``doc_id``, as ``doc_id`` and ``good``."""
    known = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg((F.max(label) > 0).alias("good"))
    return known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def fit_log_ratios(docs: DataFrame, sample: DataFrame) -> np.ndarray:
    """The logarithm of each entry's ratio: good documents over all documents.

    Counts cover every document. Each task sends one count an entry, and the driver receives the
    fixed number of entries.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, ENTRIES), np.int64)
        for batch, texts in text_slices(batches):
            good = np.asarray(batch.column(1).fill_null(False), dtype=bool)
            for entries, at in features(texts):
                counts[0] += np.bincount(entries, minlength=ENTRIES)
                counts[1] += np.bincount(entries[np.repeat(good, np.diff(at))], minlength=ENTRIES)
        seen = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0, seen]), pa.array(counts[1, seen])], ["entry", "every", "good"])

    marked = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left").select("text", "good")
    found = (
        marked.mapInArrow(run, "entry LONG, every LONG, good LONG").groupBy("entry")
        .agg(F.sum("every").alias("every"), F.sum("good").alias("good")).toPandas()
    )
    counts = np.ones((2, ENTRIES))
    counts[0, found["entry"]] += found["every"]
    counts[1, found["entry"]] += found["good"]
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def score(texts: pa.Array, doc_ids: np.ndarray, ratios: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Log weights and their sums with Gumbel noise; texts without an n-gram get minus infinity."""
    sums, lengths = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
    for entries, at in features(texts):
        sums += text_sums(ratios[entries], at)
        lengths += np.diff(at)
    weights = np.where(lengths > 0, STANDARD_LENGTH * sums / np.maximum(lengths, 1), -np.inf)
    even = (mix(doc_ids.astype(np.uint64) * np.uint64(2) + mix(np.array([seed]))) >> np.uint64(11)).astype(np.float64)
    return weights, weights - np.log(-np.log((even + 0.5) / (1 << 53)))


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight that splits good from other documents with the fewest errors; of several, the middle."""
    order = np.argsort(weights)
    weights, good = weights[order], good[order]
    errors = np.concatenate([[0], np.cumsum(good)]) + np.concatenate([np.cumsum(~good[::-1])[::-1], [0]])
    best = np.flatnonzero(errors == errors.min())
    edges = np.concatenate([[weights[0] - 1], weights, [weights[-1] + 1]])
    return float((edges[best[0]] + edges[best[-1] + 1]) / 2)


def lowest_of_top(scores: DataFrame, k: int) -> float:
    """The smallest ``noisy`` among the ``k`` largest, found by counting in ever narrower ranges."""
    scores = scores.where(F.col("noisy") > float("-inf"))
    low, high = scores.agg(F.min("noisy"), F.max("noisy")).first()
    if k < 1 or low is None:
        return float("inf")
    for _ in range(RANK_ROUNDS):
        width = (high - low) / RANK_BINS
        if low + width == low:
            break
        place = F.least(F.floor((F.col("noisy") - low) / width), F.lit(RANK_BINS - 1))
        counts = dict(scores.where(F.col("noisy").between(low, high)).groupBy(place.alias("bin")).count().collect())
        for at in sorted(counts, reverse=True):
            if counts[at] >= k:
                break
            k -= counts[at]
        low, high = low + at * width, low + (at + 1) * width
    return low


class Selection:
    """A fitted selection: the entries' log ratios, the seed, and the lowest selected sum."""

    def __init__(self, docs: DataFrame, labels: DataFrame, label: str = "quality", seed: int = 7, most_labelled: int = 20_000):
        """Fit on ``docs`` (``doc_id``, ``text``) and on ``labels`` (``doc_id`` and the column ``label``, 1: good).

        At most ``most_labelled`` labels are used. The sample has as many documents as lie above the
        weight that best splits the labelled ones. Without labelled documents, all with text are selected.
        """
        ship_package(docs.sparkSession)
        self.seed = seed
        sample = kept_table(labelled_sample(labels, label, most_labelled), "labelled-sample")
        self.ratios = fit_log_ratios(docs, sample)
        self.scores = kept_table(self._scored(docs.select("doc_id", "text")).drop("text"), "document-weights")
        known = self.scores.join(F.broadcast(sample), "doc_id").where(F.col("log_weight") > float("-inf")).select("log_weight", "good").toPandas()
        cut = best_cut(known["log_weight"].to_numpy(), known["good"].to_numpy(bool)) if len(known) else -1e300
        self.lowest = lowest_of_top(self.scores, self.scores.where(F.col("log_weight") >= cut).count())

    def _scored(self, docs: DataFrame, lowest: float | None = None) -> DataFrame:
        ratios, seed = self.ratios, self.seed

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, texts in text_slices(batches):
                ids = pc.fill_null(batch.column(batch.schema.get_field_index("doc_id")), -1).to_numpy()
                weights, noisy = score(texts, ids, ratios, seed)
                if lowest is None:
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(weights), pa.array(noisy)], [*batch.schema.names, "log_weight", "noisy"])
                else:
                    yield batch.filter(pa.array(noisy >= lowest))

        added = {} if lowest is not None else {"log_weight": F.lit(0.0), "noisy": F.lit(0.0)}
        return docs.mapInArrow(run, docs.withColumns(added).schema if added else docs.schema)

    def decisions(self) -> DataFrame:
        """``doc_id``, ``log_weight`` and ``kept`` of every document; null and empty texts are never kept.

        Documents without a ``doc_id`` are judged like others, and share one draw of noise.
        """
        return self.scores.select("doc_id", "log_weight", (F.col("noisy") >= self.lowest).alias("kept"))

    def selected(self, docs: DataFrame) -> DataFrame:
        """The selected rows of ``docs``, with all their columns."""
        return self._scored(docs, self.lowest)
