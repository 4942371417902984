"""Toxicity by a chain of linear classifiers, one for each category.

The categories are predicted in turn, and each classifier also sees the probabilities of the ones
before it. While training, those probabilities come from models that did not see the document, so a
later classifier learns how far an earlier one can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstat.llm.frames import text_slices, text_sums
from shopstat.llm.words import find_words, hash_words
from shopstat.session import ship_package

BUCKET_BITS = 17
STEM_BYTES = 6
# A term needs so many labelled documents, and so large a logarithm of its ratio, to count.
LEAST_DOCUMENTS, LEAST_RATIO = 4, 0.7
PACE = 0.02
# ASCII other than letters separates words here, so that punctuation does not make new ones.
NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed words and word beginnings of each text, and where each text's terms begin and end.

    Beginnings let a word count that is new but built like known ones.
    """
    words = find_words(pc.utf8_lower(texts), NO_LETTER)
    owner = np.tile(words.text_of, 2)
    hashes = np.concatenate([hash_words(words), hash_words(words, STEM_BYTES) ^ np.uint64(1 << 63)])
    pairs = np.unique(owner << BUCKET_BITS | (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
    return pairs & (1 << BUCKET_BITS) - 1, np.searchsorted(pairs >> BUCKET_BITS, np.arange(len(texts) + 1))


class LinearModel:
    """Logistic regression on terms and a few probabilities.

    A term enters with the logarithm of how much more often documents of the category have it than
    others. Terms that are rare or say little enter with nothing, which keeps long texts from
    adding up noise. The weights on top are found by gradient steps with momentum.
    """

    def __init__(self, found: np.ndarray, at: np.ndarray, extra: np.ndarray, labels: np.ndarray, penalty: float, steps: int):
        size, lengths = 1 << BUCKET_BITS, np.diff(at)
        every, yes = np.bincount(found, minlength=size), np.bincount(found, np.repeat(labels, lengths), size)
        ratios = np.log((yes + 0.5) / (labels.sum() + 1)) - np.log((every - yes + 0.5) / (len(labels) - labels.sum() + 1))
        ratios[(every < LEAST_DOCUMENTS) | (np.abs(ratios) < LEAST_RATIO)] = 0
        told = ratios[found] != 0
        found, at = found[told], np.concatenate([[0], np.cumsum(told)])[at]
        values, lengths = ratios[found], np.diff(at)
        weights, speed = np.zeros(size + extra.shape[1] + 1), np.zeros(size + extra.shape[1] + 1)
        rest = np.column_stack([extra, np.ones(len(labels))])
        for step in range(steps):
            momentum = step / (step + 3)
            ahead = weights + momentum * speed
            error = (_chances(text_sums(ahead[found] * values, at) + rest @ ahead[size:]) - labels) / len(labels)
            slope = np.concatenate([np.bincount(found, np.repeat(error, lengths) * values, size) + penalty * ahead[:size], error @ rest])
            speed = momentum * speed - PACE * slope
            weights += speed
        self.terms, self.rest = weights[:size] * ratios, weights[size:]

    def predict(self, found: np.ndarray, at: np.ndarray, extra: np.ndarray) -> np.ndarray:
        return _chances(text_sums(self.terms[found], at) + extra @ self.rest[:-1] + self.rest[-1])


def _chances(sums: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(sums, -50, 50)))


def best_cut(chances: np.ndarray, labels: np.ndarray) -> float:
    """The probability from which on precision and recall are in the best balance."""
    order = np.argsort(-chances)
    hits = np.cumsum(labels[order])
    balance = 2 * hits / (np.arange(1, len(order) + 1) + labels.sum())
    best = int(balance.argmax())
    after = chances[order][best + 1] if best + 1 < len(order) else 0.0
    return float((chances[order][best] + after) / 2)


class ToxicityChain:
    """A fitted chain: a model for each category in order, and the probability from which it holds."""

    def __init__(
        self, docs: DataFrame, labels: DataFrame, categories: tuple[str, ...], most_labelled: int = 8_000, folds: int = 3,
        penalty: float = 1e-4, steps: int = 150,
    ):
        """Fit on the ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, 0/1 for each category) names.

        At most ``most_labelled`` labelled documents are used, chosen by a hash of ``doc_id``; their terms,
        not their texts, come to the driver. Rows with a null label are left out. A category of
        which the sample has only one kind gets no model and is never found.
        """
        ship_package(docs.sparkSession)
        self.categories = categories
        known = labels.select("doc_id", *categories).dropna().groupBy("doc_id").agg(*(F.max(c).alias(c) for c in categories))
        sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, texts in text_slices(batches):
                found, at = terms(texts)
                lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(found, pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], lists], [*batch.schema.names[1:], "terms"])

        columns = ["doc_id", *categories]
        marked = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", *columns)
        schema = ", ".join(f"{c} {marked.schema[c].dataType.simpleString()}" for c in columns) + ", terms ARRAY<INT>"
        rows = marked.mapInArrow(run, schema).toArrow().sort_by("doc_id").combine_chunks()
        self.models: list[tuple[LinearModel, float] | None] = []
        if not rows.num_rows:
            self.models = [None] * len(categories)
            return
        lists = rows["terms"].combine_chunks()
        found, at = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(np.asarray(lists.value_lengths(), dtype=np.int64))])
        fold = np.arange(len(lists)) % folds
        extra = np.zeros((len(lists), 0))
        for category in categories:
            truth = rows[category].to_numpy().astype(np.float64)
            if truth.min() == truth.max():
                self.models.append(None)
                continue
            chances = np.zeros(len(truth))
            for k in range(folds):
                seen = fold != k
                part = found[np.repeat(seen, np.diff(at))], np.concatenate([[0], np.cumsum(np.diff(at)[seen])])
                chances[~seen] = LinearModel(*part, extra[seen], truth[seen], penalty, steps).predict(found, at, extra)[~seen]
            self.models.append((LinearModel(found, at, extra, truth, penalty, steps), best_cut(chances, truth)))
            extra = np.column_stack([extra, chances])

    def scores(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` of all ``docs`` with ``p_<category>`` and a boolean ``<category>`` for each category.

        Null and empty texts have no terms and get the probability of such a text.
        """
        models, categories = self.models, self.categories

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, texts in text_slices(batches):
                found, at = terms(texts)
                extra, chances, holds = np.zeros((len(texts), 0)), [], []
                for fitted in models:
                    if fitted is None:
                        chances.append(np.zeros(len(texts)))
                        holds.append(np.zeros(len(texts), bool))
                    else:
                        chances.append(fitted[0].predict(found, at, extra))
                        holds.append(chances[-1] >= fitted[1])
                        extra = np.column_stack([extra, chances[-1]])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *map(pa.array, chances), *map(pa.array, holds)],
                    ["doc_id", *(f"p_{c}" for c in categories), *categories],
                )

        schema = ", ".join(["doc_id LONG", *(f"p_{c} DOUBLE" for c in categories), *(f"{c} BOOLEAN" for c in categories)])
        return docs.select("doc_id", "text").mapInArrow(run, schema)
