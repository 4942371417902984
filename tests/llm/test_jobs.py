"""The text jobs and the corpus pipeline over whole tables: columns, formats, and one row for each row."""

import hashlib
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shopstat.llm import jobs


@pytest.fixture(scope="module")
def texts(spark, small):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def ids(texts):
    library = Tokenizer.from_str(jobs.tokenizer_text())
    return {i: np.array(library.encode(t, add_special_tokens=False).ids, "<u4") for i, t in texts.items()}


def test_encoded_documents(spark, small, texts, ids):
    rows = jobs.encoded_documents(spark, small)
    assert rows.columns[:4] == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    for r in rows.collect():
        assert (r.n_tokens, r.ids_sha256) == (len(ids[r.doc_id]), hashlib.sha256(ids[r.doc_id].tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_token_files(spark, small, ids):
    start = 0
    for r in sorted(jobs.token_files(spark, small).collect()):
        own = np.append(ids[r.doc_id], 0).astype("<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(own), zlib.crc32(own.tobytes()))
        start += len(own)


def test_source_mixture(spark, small):
    rows = jobs.source_mixture(spark, small).toPandas()
    assert rows.columns.tolist()[:5] == ["doc_id", "size", "source_size", "target", "taken"]
    sources = {r.doc_id: r.source for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "source").collect()}
    by_source = rows.groupby(rows.doc_id.map(sources), dropna=False).agg({"target": "first", "taken": "sum"})
    assert (abs(by_source.taken - by_source.target) <= 0.01 * by_source.target).all()
    assert (rows.taken <= 3 * rows["size"]).all() and rows.target.groupby(rows.doc_id.map(sources), dropna=False).first().sum() == pytest.approx(rows["size"].sum())


def test_document_quality(spark, small, texts):
    rows = jobs.document_quality(spark, small).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.kept and r.base_failed) and r.n_words == len(texts[r.doc_id].encode().split())


def test_document_groups(spark, small):
    rows = jobs.document_groups(spark, small).collect()
    assert all(len(r.fingerprint) == 16 and int(r.fingerprint, 16) >= 0 and r.component_id <= r.doc_id for r in rows)


@pytest.mark.parametrize("job,columns", [
    (jobs.pseudonymous_documents, ["doc_id", "text", "lang", "source", "n_chars", "n_pseudonyms"]),
    (jobs.document_selection, ["doc_id", "log_weight", "kept"]),
    (jobs.toxic_documents, ["doc_id", "p_low_quality", "p_toxic", "toxic"]),
    (jobs.embedding_groups, ["vec_id", "n_links", "component_id", "kept"]),
    (jobs.page_verdicts, ["page_id", "host", "path", "rule", "verdict"]),
])
def test_one_row_for_each_row(spark, odd, job, columns):
    table = {"vec_id": "embeddings", "page_id": "pages"}.get(columns[0], "documents")
    rows = job(spark, odd)
    assert sorted(rows.columns) == sorted(columns)
    assert rows.count() == spark.read.parquet(f"{odd}/{table}.parquet").count()


def test_pipeline_ends_in_tokens_of_kept_documents(spark, small, texts):
    rows = corpus_pipeline.run(spark, small)
    documents = spark.read.parquet(f"{small}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, small).columns == documents.columns
    kept = {r.doc_id for r in rows.select("doc_id").collect()}
    assert len(corpus_pipeline.STAGES) == 5 and 0 < len(kept) < len(texts) and kept < texts.keys()
