"""Token ids against the tokenizers library, round trips, and searches in token files."""

import hashlib
import json
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shopstat.llm import bpe, wavelet
from shopstat.llm.frames import kept_table
from shopstat.llm.jobs import tokenizer_text

# Texts made up for the test: white space of all kinds, special strings, long runs, several scripts.
ODD = [
    None, "", " ", "  ", "a  b", " a", "a ", "a \n b\n\n  c", "x<|endoftext|>y", "foo  <|endoftext|>  bar", "don't we'll I'M",
    "a" * 3000, " " * 300 + "x", "-" * 500, "日本語 テキスト 😀😀", "\x1c a\x1d b \x85c", "½²³ 12３", "aaa aaaa aaaaa", "same", "same",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(tokenizer_text())


@pytest.mark.parametrize("make", [lambda t: bpe.TrieTextEncoder(bpe.Vocabulary(t)), wavelet.LibraryTextEncoder])
def test_ids_equal_the_librarys(library, make):
    rng = random.Random(1)
    letters = ["a", "b", " ", "  ", "\n", "\t", "<|endoftext|>", "'s", ".", "é", "日", "\x1f", "0"]
    texts = [t or "" for t in ODD] + ["".join(rng.choice(letters) for _ in range(rng.randint(0, 40))) for _ in range(500)]
    ids, at = make(tokenizer_text()).encode(pa.array(texts, pa.large_string()))
    for text, a, b in zip(texts, at, at[1:]):
        assert ids[a:b].tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_round_trips(spark, library):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(ODD)], "doc_id LONG, text STRING, n_tokens LONG")
    rows = {r.doc_id: r for r in bpe.round_trips(docs, tokenizer_text()).collect()}
    back = {r.doc_id: r.text for r in bpe.decode_texts(bpe.encode_texts(docs, tokenizer_text()), tokenizer_text()).collect()}
    for i, text in enumerate(ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert back[i] == (text or "")
        assert (rows[i].n_tokens, rows[i].ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert bpe.round_trips(docs.limit(0), tokenizer_text()).collect() == []


def test_searches_in_a_token_file():
    ids = np.random.default_rng(3).integers(0, 50_000, 300_000)
    ids[:1000] = 7
    shard = wavelet.Shard(wavelet.write_shard(ids, np.array([5, 6]), np.array([100_000, 200_000])))
    places = np.flatnonzero(ids == 7)
    assert (shard.tokens() == ids).all()
    assert [shard.token(i) for i in (0, 262_143, 262_144, 299_999)] == ids[[0, 262_143, 262_144, 299_999]].tolist()
    assert shard.count(7) == len(places) and shard.count(7, 500, 270_000) == ((places >= 500) & (places < 270_000)).sum()
    assert shard.count(1 << 20) == 0
    assert [shard.place(7, k) for k in (0, 10, len(places) - 1)] == [places[0], places[10], places[-1]]


def test_token_files_in_document_order(spark, library, tmp_path):
    docs = spark.createDataFrame([(3 * i, t) for i, t in enumerate(ODD)], "doc_id LONG, text STRING").repartition(4)
    shards = kept_table(wavelet.write_token_shards(docs, tokenizer_text(), str(tmp_path), shard_tokens=50), "test-shards")
    rows, start = sorted(wavelet.read_token_shards(shards).collect()), 0
    assert len(rows) == len(ODD)
    for row, text in zip(rows, ODD):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert wavelet.token_shards(docs.limit(0), tokenizer_text(), str(tmp_path / "none")).collect() == []
    unnamed = spark.createDataFrame([(4, "b"), (None, "a")], "doc_id LONG, text STRING")
    rows = wavelet.token_shards(unnamed, tokenizer_text(), str(tmp_path / "unnamed")).collect()
    assert {r.doc_id: r.start for r in rows} == {None: 0, 4: 2}


def test_full_caches_start_anew(library, monkeypatch):
    monkeypatch.setattr(bpe, "HELD_BYTES", 500)
    monkeypatch.setattr(wavelet, "HELD_BYTES", 500)
    texts = [" ".join(f"w{i * k}" for i in range(30)) for k in range(1, 20)]
    for encoder in (bpe.TrieTextEncoder(bpe.Vocabulary(tokenizer_text())), wavelet.LibraryTextEncoder(tokenizer_text())):
        for text in texts:
            assert encoder.encode(pa.array([text], pa.large_string()))[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_other_kinds_of_vocabulary_are_refused():
    file = json.loads(tokenizer_text())
    with pytest.raises(ValueError):
        bpe.Vocabulary(json.dumps(file | {"normalizer": {"type": "Lowercase"}}))
