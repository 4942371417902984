"""Spelling forms, text fingerprints and conversation tries against plain versions on small made-up rows."""

import hashlib
import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopstat.llm import spelling, syncmers
from shopstat.llm.prefix_trie import conversation_trie, trie_nodes, turn_digests


def plain_trie(paths: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Nodes of all prefixes, each worked out from its members."""
    nodes: dict[tuple, list[int]] = {}
    for conv, turns in paths.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    out = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(len(q) > len(p) and q[: len(p)] == p for q in below)]
        saved = sum((len(nodes[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        ends = ",".join(str(c) for c in sorted(members) if len(paths[c]) == len(path))
        parent = min(nodes[path[:-1]]) if path else None
        out.append((min(members), len(path), parent, len(members), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


def test_trie_equals_plain_prefixes(spark):
    rng = np.random.default_rng(3)
    # made-up turns of few kinds, so that many conversations begin alike
    paths = {i - 40: [("user" if t % 2 == 0 else "", "hm " * rng.integers(3)) for t in range(rng.integers(1, 9))] for i in range(300)}
    paths |= {1000 + i: paths[0] for i in range(200)}
    paths |= {2000: [("user", f"turn {t}") for t in range(120)], 2001: [("user", f"turn {t}") for t in range(90)] + [("user", "other")]}
    rows = [(c, t if t else None, role or None, text or None, "x") for c, turns in paths.items() for t, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "of no conversation", "x"))
    table = spark.createDataFrame(rows, "conv_id LONG, turn LONG, role STRING, text STRING, digest STRING")
    assert sorted(map(tuple, conversation_trie(table).collect())) == plain_trie(paths)
    members = spark.createDataFrame([(-500,), (0,), (None,)], "conv_id LONG")
    assert sorted(map(tuple, trie_nodes(turn_digests(table), members).collect())) == plain_trie({**paths, -500: []})
    assert conversation_trie(table.limit(0)).collect() == []
    alone = trie_nodes(turn_digests(table.limit(0)), members).collect()
    assert sorted(map(tuple, alone)) == plain_trie({-500: [], 0: []})


def near(a: str, b: str) -> bool:
    """Whether one letter inserted, deleted or replaced makes one word the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_word_forms_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    words = {"".join(rng.choice(list("abÀ"), rng.integers(1, 9))) for _ in range(700)} | {"a" * 300, "a" * 299, "c" * 40}
    counts = {w: int(rng.choice([1, 2, 3, 4, 9, 20, 50])) for w in sorted(words)}
    table = spark.createDataFrame([(w, n) for w, n in counts.items()] + [(None, 5)], "word STRING, n INT")
    found = {r.word: r for r in spelling.word_forms(table.select(F.explode(F.array_repeat("word", F.col("n"))).alias("word"))).collect()}
    vocabulary = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    form = {}
    for w, n in vocabulary.items():
        around = sorted((-vocabulary[v], v) for v in vocabulary if near(w, v))
        form[w] = around[0][1] if around and -around[0][0] >= 2 * n else None
        assert (found[w].n, found[w].n_near, found[w].form) == (n, len(around), form[w])
        assert found[w].form_n == (vocabulary[form[w]] if form[w] else None)
    for w in vocabulary:
        root = w
        while form[root]:
            root = form[root]
        assert found[w].root == root
    assert len(found) == len(vocabulary) and sum(f is not None for f in form.values()) > 50
    assert spelling.word_forms(table.limit(0)).collect() == []


def test_letter_runs_lower_only_plain_capitals(spark):
    docs = spark.createDataFrame([(1, "ÀB'c éÉ 12 Zoé×"), (2, None), (3, "")], "doc_id LONG, text STRING")
    assert [r.word for r in spelling.letter_runs(docs).collect()] == ["Àb", "c", "éÉ", "zoé×"]


def plain_anchors(text: bytes) -> list[int]:
    """Places of stretches whose smallest piece, by its hash, is the first or last; and of the text's own ends."""
    value = syncmers._inner_hashes(np.frombuffer(text, np.uint8)).tolist()
    last = len(text) - syncmers.SPAN
    lowest = [min(value[i : i + syncmers.LAST + 1]) for i in range(last + 1)]
    return [i for i in range(last + 1) if lowest[i] in (value[i], value[i + syncmers.LAST]) or i in (0, last)]


def test_anchors_equal_plain_search_in_pieces_too(monkeypatch):
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(list("abcdé \n"), n)) for n in (0, 39, 40, 41, 500, 3000)] + ["a" * 100, "", None]
    whole = syncmers.fingerprints(pa.array(texts)).to_pylist()
    monkeypatch.setattr(syncmers, "PIECE", 64)
    assert syncmers.fingerprints(pa.array(texts)).to_pylist() == whole
    for text, digits in zip(texts, whole):
        raw = (text or "").encode()
        steps = [int(digits[i : i + 2], 16) for i in range(0, len(digits), 10)]
        places = plain_anchors(raw) if len(raw) >= syncmers.SPAN else [0] * bool(raw)
        assert list(itertools.accumulate(steps)) == places


def test_likeness_is_the_share_in_common(spark):
    rng = np.random.default_rng(6)
    a, b, c = ("".join(rng.choice(list("abcdefgh "), 4000)) for _ in range(3))
    cases = [(a, a, 1), (a, b, 0), (a + b, b + c, 0.5), (a + b, a + "!" + b, 1), (a, a + a, 2 / 3), ("", None, 1), ("", a, 0), ("short", "short", 1), ("short", "other", 0)]
    table = spark.createDataFrame([(x, y, float(want)) for x, y, want in cases], "left STRING, right STRING, want DOUBLE")
    prints = table.select(syncmers.fingerprint("left").alias("a"), syncmers.fingerprint("right").alias("b"), "want")
    for r in prints.select("want", syncmers.likeness("a", "b").alias("got")).collect():
        assert r.got == pytest.approx(r.want, abs=0.02)
    both = syncmers.with_comparisons(table.withColumn("fingerprint", F.lit(1)), "left", {"other": "right"})
    assert both.columns == ["want", "fingerprint", "other_fingerprint", "other_likeness"]
    assert sorted(both.collect()) == sorted(prints.select("want", "a", "b", syncmers.likeness("a", "b")).collect())
    assert syncmers.with_comparisons(table.limit(0), "left", {"other": "right"}).collect() == []
