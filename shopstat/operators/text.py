"""TF-IDF term weights; texts are counted within their rows.

Tokens are maximal runs of two or more Unicode letters, digits or
underscores of the lower-cased text, without stop words. The vocabulary (the
most frequent terms) is one grouped count of terms; each text is then counted
where it lies, so only counts of the vocabulary's terms are shuffled.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstat.workspace import solid

TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def english_stop_words() -> list[str]:
    """Spark's built-in English stop-word list."""
    return StopWordsRemover.loadDefaultStopWords("english")


def terms(text: str, stop_words: list[str]) -> Column:
    """The tokens of a text in order, stop words left out; a null text has none."""
    tokens = F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(TOKEN_PATTERN), 0)
    return F.filter(tokens, lambda t: ~t.isin(stop_words)) if stop_words else tokens


def tfidf(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", max_features: int = 500,
          stop_words: list[str] | None = None) -> DataFrame:
    """(doc_id, term, weight): count x (ln((1 + n) / (1 + df)) + 1), L2-normalized per document."""
    stops = stop_words if stop_words is not None else english_stop_words()
    tokens = docs.select(F.col(doc_id).alias("doc_id"), terms(text, stops).alias("terms"))
    totals = tokens.select(F.explode("terms").alias("term")).groupBy("term").count()
    vocab = [r["term"] for r in totals.orderBy(F.desc("count"), "term").limit(max_features).collect()]
    if not vocab:
        return tokens.select("doc_id", F.lit("").alias("term"), F.lit(0.0).alias("weight")).limit(0)
    counter = CountVectorizerModel.from_vocabulary(vocab, inputCol="terms", outputCol="counts")
    # kept, as they take little room and much time
    counts = solid(counter.transform(tokens).select("doc_id", F.unwrap_udt("counts").alias("counts")))
    # rows with the same id are one document
    entries = counts.repartition("doc_id").select("doc_id", F.inline(F.arrays_zip("counts.indices", "counts.values")).alias("at", "count"))
    merged = entries.groupBy("doc_id", "at").agg(F.sum("count").alias("count"))
    df = {r["at"]: r["count"] for r in merged.groupBy("at").count().collect()}
    n = counts.count()
    idf = F.array(*[F.lit(math.log((1 + n) / (1 + df[i])) + 1) for i in range(len(vocab))])
    weighted = merged.select("doc_id", F.get(F.array(*map(F.lit, vocab)), "at").alias("term"), (F.col("count") * F.get(idf, "at")).alias("w"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("doc_id")))
    return weighted.select("doc_id", "term", (F.col("w") / norm).alias("weight"))
