"""Near-duplicate texts and vectors and their components, against all-pairs comparisons on small tables."""

import numpy as np
from xxhash import xxh64_intdigest

from shopstat.llm import embeddings, simhash
from shopstat.llm.components import connected_components


def components(linked: np.ndarray) -> np.ndarray:
    """The lowest index reachable, from a matrix of links."""
    label = np.arange(len(linked))
    while True:
        lower = np.where(linked, label[None, :], len(label)).min(axis=1)
        if (np.minimum(lower, label) == label).all():
            return label
        label = np.minimum(lower, label)


def test_components_of_a_long_path_and_a_hub(spark):
    path = [(i, i + 1) for i in range(40)]
    hub = [(100, 100 + i) for i in range(1, 300)]
    edges = spark.createDataFrame([*path, *hub, (500, 500), (7, None)], "a LONG, b LONG")
    found = {r.id: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(300)}}
    assert connected_components(edges.limit(0)).collect() == []


def test_text_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(60)]
    texts: list[str | None] = [None, "", " \n", "One", "one", "two words", "ONE TWO three"]
    for _ in range(12):  # a text and copies in which one word more is changed each time
        text = rng.choice(words, 150)
        for _ in range(6):
            text = text.copy()
            text[rng.integers(150)] = "new"
            texts.append(" ".join(text))
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id LONG, text STRING, fingerprint LONG")
    prints = []
    for text in texts:
        own = (text or "").lower().split()
        shingles = [" ".join(own[i : i + 3]) for i in range(max(1, len(own) - 2))] if own else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    prints = np.array(prints, np.uint64)
    want = components(np.bitwise_count(prints[:, None] ^ prints) <= 3)
    rows = sorted(simhash.near_duplicates(docs).collect())
    assert [r.fingerprint for r in rows] == prints.view(np.int64).tolist()
    assert [r.component_id for r in rows] == want.tolist()
    assert len(set(want.tolist())) < len(texts) - 5
    left = simhash.without_near_duplicates(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(set(want.tolist()))
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


def test_vector_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 16)  # so that small buckets are cut in blocks too
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((6, 16))
    vectors = [(centres[i % 6] + 0.12 * rng.standard_normal(16)).astype(np.float32).tolist() for i in range(240)]
    vectors += vectors[:30]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] * 16, []]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, vectors[0], None)]
    table = spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<FLOAT>, label INT")
    found = {r.vec_id: r for r in embeddings.near_duplicate_vectors(table, recall=0.99999).collect()}
    assert len(found) == len(rows)
    unit = np.array(vectors, np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    side = np.arange(len(vectors)) % 2
    linked = (unit @ unit.T >= 0.93) & (side[:, None] == side)
    want = components(linked)
    for i in range(len(vectors)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (linked[i].sum() - 1, want[i], want[i] == i)
    for i in [*range(1000, 1000 + len(odd)), 2000]:
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)
    assert embeddings.near_duplicate_vectors(table.limit(0)).collect() == []
