"""Mixtures, quality rules, pseudonyms, selection, toxicity and page verdicts on small made-up tables."""

import re
from collections import Counter

import numpy as np
import pytest

from shopstat.llm import importance, link_trust, mixing, pseudonyms, quality_rules, toxicity

SCHEMA = "doc_id LONG, text STRING, source STRING"


def targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, full = {n: weights[i % len(weights)] for i, n in enumerate(names)}, {}
    while True:
        rest = [n for n in names if n not in full]
        left = sum(sizes.values()) - sum(full.values())
        shares = {n: left * weight[n] / sum(weight[m] for m in rest) for n in rest}
        over = [n for n in rest if shares[n] > most * sizes[n]]
        if not over:
            return full | shares
        full |= {n: most * sizes[n] for n in over}


def test_mixture_meets_its_targets(spark):
    rng = np.random.default_rng(1)
    rows = [(i, "w " * int(rng.integers(0, 60)), ["a", "b", "c", "d", None][min(int(rng.exponential(1.2)), 4)]) for i in range(800)]
    rows += [(900, None, "a"), (901, "", "z"), (902, "x\x0by\x1cz", "b")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA + ", size INT, target INT")
    found = mixing.mix_sources(docs).collect()
    assert sorted(found) == sorted(mixing.mix_sources(docs.repartition(3)).collect())
    sizes, taken = Counter(), Counter()
    for r in found:
        assert r.mix_size == len((r.text or "").encode().split())
        assert r.mix_taken <= 3 * r.mix_size and (r.mix_taken == 0 or r.mix_taken % r.mix_size == 0)
        sizes[r.source] += r.mix_size
        taken[r.source] += r.mix_taken
    want = targets(dict(sizes))
    for r in found:
        assert r.mix_source_size == sizes[r.source] and r.mix_target == pytest.approx(want[r.source])
    assert all(abs(taken[s] - want[s]) <= 2 for s in sizes)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and sum(len(r.text.encode().split()) for r in mixed.collect()) == sum(taken.values())
    assert mixing.mix_sources(docs.limit(0)).collect() == []


def test_budget_is_met_as_nearly_as_sizes_allow():
    rng = np.random.default_rng(4)
    for _ in range(60):
        counts = {int(s): int(rng.integers(1, 4)) for s in rng.integers(1, 20, 4)}
        budget, sums = int(rng.integers(0, 60)), {0}
        for size, n in counts.items():
            sums = {s + size * k for s in sums for k in range(n + 1)}
        chosen = mixing.fill_budget(budget, counts)
        assert all(0 < n <= counts[s] for s, n in chosen.items())
        assert abs(sum(s * n for s, n in chosen.items()) - budget) == min(abs(s - budget) for s in sums)
        takes = mixing.fill_source(budget, budget, 0, 3, counts)
        free = {0}
        for size, n in counts.items():
            free = {s + size * k for s in free for k in range(3 * n + 1)}
        assert all(0 <= n <= 3 * counts[s] for s, n in takes.items())
        assert abs(sum(s * n for s, n in takes.items()) - budget) == min(abs(s - budget) for s in free)


def test_small_sources_repeat_documents_to_meet_their_targets(spark):
    # one copy of each and one more of some would leave "a" off its target
    rows = [(i, "w " * n, "a") for i, n in enumerate((3, 7, 11, 13))] + [(9, "w " * 40, "b"), (10, "w " * 32, "b")]
    docs = spark.createDataFrame([(*r, 5) for r in rows], SCHEMA + ", mix_size INT")
    found = mixing.mix_sources(docs).collect()
    taken = Counter()
    for r in found:
        taken[r.source] += r.mix_taken
        assert r.mix_taken in {r.mix_size * k for k in range(4)}
    want = targets({"a": 34, "b": 72})
    for source, sizes in (("a", (3, 7, 11, 13)), ("b", (40, 32))):
        sums = {0}
        for size in sizes:
            sums = {s + size * k for s in sums for k in range(4)}
        assert abs(taken[source] - want[source]) <= min(abs(s - want[source]) for s in sums) + 1
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_rule_measures_equal_a_direct_count(spark):
    texts = [None, "", "a b c d e f a b c d e g", "x\n\nx\nx \ny", "one # two | <three>", "é" * 50, "A B! " * 30, "a\x1cb c\x0bd"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id LONG, text STRING, failed LONG")
    ledger = quality_rules.rule_ledger(docs)
    for row in ledger.collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        again = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        assert (row.n_words, row.word_chars, row.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert (row.n_symbols, row.n_repeat_words) == (len(re.findall(r"[#*$%&|<>]", text)), len(again))
        assert bool(row.failed & 1) == (len(words) < 10)
    rows = {r.rule: r for r in quality_rules.rule_ablation(ledger, "1").collect()}
    failed = [r.failed for r in ledger.collect()]
    assert rows["few_words"].n_failed == sum(f & 1 for f in failed) and rows["few_words"].n_only == failed.count(1)
    assert quality_rules.rule_ledger(docs.limit(0)).collect() == []


def test_pseudonyms_keep_formats_and_links(spark):
    f = pseudonyms.Feistel("key")
    for size in (2, 3, 10, 100, 999):
        assert sorted(f.number(i, size, "t") for i in range(size)) == list(range(size))
    # Personal data made up for the test.
    text = "Ann ann.20@mail4.example.com, +1 (017) 555-7713, 129.38.82.176, 4111 1111 1111 1111, 1980-02-29. Again 129.38.82.176"
    clean = "Version 2.0 of 10.5 in 1,000; 4111111111111112 and 2023-02-30 @ 3 pm."
    docs = spark.createDataFrame([(1, text, 7), (2, "x 129.38.82.176", 15), (3, clean, 1), (4, None, None), (5, "", 0)], "doc_id LONG, text STRING, n_chars LONG")
    rows = {r.doc_id: r for r in pseudonyms.pseudonymized_documents(docs, "key").collect()}
    new = rows[1].text
    assert rows[1].n_pseudonyms == 6 and rows[1].n_chars == len(new)
    assert not any(x in new for x in ("ann.20", "mail4", "555-7713", "129.38.82.176", "4111 1111 1111 1111", "1980-02-29"))
    card = re.search(r"4\d{3} \d{4} \d{4} \d{4}", new).group().replace(" ", "")
    assert pseudonyms.check_digit(card[:-1]) == card[-1]
    address = rows[2].text[2:]
    assert new.count(address) == 2
    assert (rows[3].text, rows[4].text, rows[5].text, rows[3].n_chars) == (clean, None, "", 1)
    assert pseudonyms.pseudonymized_documents(docs.limit(0), "key").collect() == []
    twice = pseudonyms.pseudonymized_documents(pseudonyms.pseudonymized_documents(docs, "key"), "key")
    assert twice.columns == [*docs.columns, "n_pseudonyms"] and twice.count() == 5


def test_pseudonyms_equal_plain_replacement_in_a_long_text():
    f = pseudonyms.Feistel("key")
    # Addresses and dates made up for the test.
    values = [f"129.38.{i // 250}.{i % 250}" if i % 3 else f"2001-02-{i % 28 + 1:02d}" for i in range(60_000)]
    new, n = pseudonyms.pseudonymize(" x ".join(values), f)
    one = {v: pseudonyms.pseudonymize(v, f)[0] for v in set(values)}
    assert n == len(values) and new == " x ".join(one[v] for v in values)


def prose(rng, n: int = 60) -> str:
    return " ".join(rng.choice("the of and house river walks over green some light".split(), n))


def test_selection_keeps_held_out_good_documents(spark):
    rng = np.random.default_rng(6)
    good = rng.random(600) < 0.7
    texts = [prose(rng) if g else " ".join(f"{w}$$#" for w in prose(rng).upper().split()) for g in good]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(900, None, "x"), (901, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, good STRING")
    labels = spark.createDataFrame([(i, int(good[i])) for i in range(300)] + [(5, int(good[5])), (6, None)], "doc_id LONG, quality INT")
    selection = importance.Selection(docs, labels)
    kept = {r.doc_id for r in selection.decisions().where("kept").collect()}
    assert kept == {i for i in range(600) if good[i]}
    assert {r.doc_id for r in selection.selected(docs).collect()} == kept and selection.selected(docs).columns == docs.columns
    assert importance.Selection(docs.limit(0), labels).decisions().collect() == []
    assert importance.Selection(docs, labels.limit(0)).decisions().where("kept").count() == 600


def test_toxic_words_are_found_in_unseen_documents(spark):
    rng = np.random.default_rng(8)
    toxic = rng.random(900) < 0.3
    texts = [prose(rng) + (f", {rng.choice(['Nastyone', 'vileness'])}! " + prose(rng, 5) if t else "") for t in toxic]
    docs = spark.createDataFrame([*enumerate(texts), (1000, None)], "doc_id LONG, text STRING")
    labels = spark.createDataFrame([(i, int(rng.random() < 0.5), int(toxic[i]), 1) for i in range(450)], "doc_id LONG, rude INT, toxic INT, always INT")
    rows = {r.doc_id: r for r in toxicity.ToxicityChain(docs, labels, ("rude", "always", "toxic")).scores(docs).collect()}
    assert np.mean([rows[i].toxic == toxic[i] for i in range(450, 900)]) > 0.98
    assert not rows[1000].toxic and not rows[3].always
    assert toxicity.ToxicityChain(docs.limit(0), labels, ("toxic",)).scores(docs).where("toxic").count() == 0


def test_page_verdicts_by_rule_and_by_links(spark):
    rules = spark.createDataFrame([("bad.org/", "block"), ("ok.bad.org/en/", "allow"), ("good.com/", "allow")], "rule STRING, verdict STRING")
    link = "<a class=x href='{}'>x</a>".format
    pages = [
        (1, "http://WWW.bad.org/a?x#y", None), (2, "https://ok.bad.org/en/1", ""), (3, "http://notbad.org/", link("/home")),
        (4, "http://farm.net/1", link("http://bad.org/x") * 9), (5, "http://farm.net/2", link("//bad.org/y") * 9), (6, None, None), (7, "mailto:x", None),
        (8, "http://plain.net", link("http://good.com/")), *((20 + i, f"http://bad.org/{i}", None) for i in range(30)),
    ]
    rows = {r.page_id: r[1:] for r in link_trust.judged_pages(spark.createDataFrame(pages, "page_id LONG, url STRING, html STRING"), rules).collect()}
    assert rows[1] == ("www.bad.org", "/a", "bad.org/", "block")
    assert rows[2] == ("ok.bad.org", "/en/1", "ok.bad.org/en/", "allow")
    assert rows[3] == ("notbad.org", "/", None, "allow")
    assert rows[4] == ("farm.net", "/1", None, "block") and rows[5][3] == "block"  # it links to nothing but a blocked host
    assert rows[6] == rows[7] == ("", "", None, "allow")
    assert rows[8] == ("plain.net", "", None, "allow")


def test_scores_settle_where_a_direct_solution_lies(spark):
    # trust circles through hosts that lead on to each other, so that it settles slowly
    hosts, rng = [f"h{i}" for i in range(6)], np.random.default_rng(9)
    links = [(a, b, int(rng.integers(1, 5))) for i, a in enumerate(hosts) for b in (hosts[(i + 1) % 6], hosts[(i + 2) % 6])]
    seeds = [("trust", "h0", 900.0), ("distrust", "h3", 40.0)]
    found = link_trust.spread_scores(
        spark.createDataFrame(seeds, "kind STRING, host STRING, seed DOUBLE"), spark.createDataFrame(links, "source STRING, target STRING, count LONG")
    ).collect()
    moves = np.zeros((6, 6))
    for a, b, n in links:
        moves[hosts.index(a), hosts.index(b)] += n
    for kind, way, at, seed in (("trust", moves, 0, 900), ("distrust", moves.T, 3, 40)):
        start = np.eye(6)[at] * seed
        want = np.linalg.solve(np.eye(6) - 0.85 * (way / way.sum(axis=1, keepdims=True)).T, 0.15 * start)
        got = {r.host: r.score for r in found if r.kind == kind}
        assert [got[h] for h in hosts] == pytest.approx(want.tolist(), abs=1e-3)
