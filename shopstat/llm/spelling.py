"""Spelling variants: words one letter apart, and the common form that a rare one goes back to.

Two words that differ by one letter agree exactly in the left or in the right half of one of them. So
words are dealt out by their halves, and each lot gets an FM-index: the ranks of all suffixes of its
delimited vocabulary. A half is matched exactly from the word's end inwards, as an interval of ranks; the
interval is then extended across the other half with one letter inserted, deleted or replaced. The
left half is searched in the index of the words read backwards, which makes the index bidirectional.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstat.llm.frames import kept_table, spread
from shopstat.session import ship_package

LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOT_WORDS = 50_000  # words in a lot on average, at most
QUERIES = 10_000  # words searched for together


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for each run of Latin letters in each ``text``, with A to Z in lower case; null texts have none."""
    words = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), 0)).alias("word"))
    return words.withColumn("word", F.when(F.col("word").rlike("[A-Z]"), F.translate("word", CAPITALS, CAPITALS.lower())).otherwise(F.col("word")))


class SuffixRanks:
    """An FM-index over distinct words, each ended by a delimiter, to match patterns from their last letter to their first.

    ``codes`` has the words' letters as numbers from 1 on, ``at`` where each word begins. An interval of
    ranks stands for all suffixes that begin with the letters matched so far.
    """

    def __init__(self, codes: np.ndarray, at: np.ndarray):
        lengths = np.diff(at)
        self.words = len(lengths)
        self.size = size = len(codes) + self.words
        begin = at[:-1] + np.arange(self.words)
        flat = np.zeros(size, np.int64)
        flat[spread(begin, lengths)] = codes
        left = np.repeat(begin + lengths, lengths + 1) - np.arange(size)  # letters up to the delimiter
        rank, step = flat, 1
        while step <= lengths.max(initial=0):  # ranks by 1, 2, 4, ... letters
            ahead = np.where(left >= step, np.roll(rank, -step) + 1, 0)
            rank = np.unique(rank * (size + 2) + ahead, return_inverse=True)[1]
            step *= 2
        order = np.argsort(rank, kind="stable")
        self.letters = np.unique(codes)
        self.before = np.roll(flat, 1)[order]  # the letter before each suffix, 0 if it is a whole word
        self.steps = np.sort(self.before * size + np.arange(size))
        self.word_of = np.repeat(np.arange(self.words), lengths + 1)[order]

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after one more letter to the left."""
        return np.searchsorted(self.steps, letter * self.size + low), np.searchsorted(self.steps, letter * self.size + high)

    def any_letter(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The letters that come before each interval: the interval's number, the letter and the new interval."""
        wide, width = high - low > len(self.letters), high - low  # of a narrow interval every rank is looked at
        narrow = np.flatnonzero(~wide)
        which = np.concatenate([np.repeat(np.flatnonzero(wide), len(self.letters)), np.repeat(narrow, width[narrow])])
        letter = np.concatenate([np.tile(self.letters, int(wide.sum())), self.before[spread(low[narrow], width[narrow])]])
        which, letter = np.divmod(np.unique(which * self.size + letter), self.size)
        which, letter = which[letter > 0], letter[letter > 0]
        low, high = self.extend(letter, low[which], high[which])
        found = low < high
        return which[found], letter[found], low[found], high[found]

    def one_letter_off(self, patterns: np.ndarray, exact: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a pattern (a row of ``patterns``) and a word that has its last ``exact`` letters and differs once before them."""
        length = patterns.shape[1]
        who = np.arange(len(patterns))
        low, high = np.zeros(len(who), np.int64), np.full(len(who), self.words)
        off: list[np.ndarray] = [np.zeros(0, np.int64)] * 3  # pattern and interval of searches that used their error
        for place in range(length - 1, -2, -1):
            new = [off]
            if place < length - exact:  # in the half where one error is allowed
                which, letter, a, b = self.any_letter(low, high)
                new.append([who[which], a, b])  # the word has a letter more
            if place >= 0:
                moved = [np.concatenate(x) for x in zip(*new)]
                a, b = self.extend(patterns[moved[0], place], moved[1], moved[2])
                kept = a < b
                off = [moved[0][kept], a[kept], b[kept]]
                if place < length - exact:
                    other = letter != patterns[who[which], place]
                    replaced = [who[which][other], new[1][1][other], new[1][2][other]]
                    off = [np.concatenate(x) for x in zip(off, replaced, [who, low, high])]  # the last one: a letter less
                low, high = self.extend(patterns[who, place], low, high)
                kept = low < high
                who, low, high = who[kept], low[kept], high[kept]
            else:
                off = [np.concatenate(x) for x in zip(*new)]
        a, b = self.extend(np.zeros(len(off[0]), np.int64), off[1], off[2])  # a whole word: the delimiter comes before it
        whole = a < b
        pairs = np.unique(off[0][whole] * self.words + self.word_of[self.steps[a[whole]]])
        return np.divmod(pairs, self.words)


def _near_words(lot: pa.Table) -> pa.Table:
    """For each word of a lot that is searched for: how many words are near it on this side, and the most frequent of them."""
    lot = lot.group_by("word").aggregate([("n", "max"), ("wanted", "max"), ("left", "max")]).sort_by("word").combine_chunks()
    words, counts, left = lot["word"].combine_chunks(), lot["n_max"].to_numpy(), lot["left_max"][0].as_py()
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    at = np.concatenate([[0], np.cumsum(lengths)])
    points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    codes = np.unique(points, return_inverse=True)[1].astype(np.int64) + 1
    ahead = codes  # letters in reading order
    if left:
        codes = codes[np.repeat(at[:-1] + at[1:] - 1, lengths) - np.arange(len(codes))]
    index, wanted, found = SuffixRanks(codes, at), lot["wanted_max"].to_numpy(zero_copy_only=False), []
    for length in np.unique(lengths[wanted]).tolist():
        queries, half = np.flatnonzero(wanted & (lengths == length)), length // 2
        for start in range(0, len(queries), QUERIES):
            some = queries[start : start + QUERIES]
            who, near = index.one_letter_off(codes[at[some][:, None] + np.arange(length)], half if left else length - half)
            who = some[who]
            if not left:  # words that share the left half too are found there
                places = np.arange(half)
                fits = lengths[near] >= half
                same = ahead[at[who][:, None] + places] == ahead[np.minimum(at[near][:, None] + places, len(ahead) - 1)]
                new = ~(fits & same.all(axis=1))
                who, near = who[new], near[new]
            found.append((who, near))
    who, near = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
    order = np.lexsort((near, -counts[near], who))  # words are in code-point order
    who, near = who[order], near[order]
    own, first, n_near = np.unique(who, return_index=True, return_counts=True)
    return pa.table({"word": words.take(pa.array(own)), "n_near": n_near, "near": words.take(pa.array(near[first])), "near_n": counts[near[first]]})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For each ``word`` of a vocabulary with counts ``n`` that has near words: ``n_near``, and the most frequent one as ``near``, ``near_n``.

    Words are near if they differ by one letter inserted, deleted or replaced. Among equally frequent
    ones the first in code-point order counts. Words of one letter are near nothing.
    """
    ship_package(vocabulary.sparkSession)
    length = F.length("word")
    sides = F.explode(F.array(F.lit(True), F.lit(False)))
    # a word is looked for by its own half, and found by the half that a word of nearly its length would have
    lengths = F.explode(F.array(length - 1, length, length + 1))
    rows = vocabulary.where(length > 1).select("word", "n", sides.alias("left")).select("*", lengths.alias("length")).where("length > 1")
    half = F.floor(F.col("length") / 2).cast("int")
    part = F.when(F.col("left"), F.substring("word", F.lit(1), half)).otherwise(F.expr("right(word, length - floor(length / 2))"))
    lots = max(int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions")), 6 * vocabulary.count() // LOT_WORDS + 1)
    lot = F.pmod(F.xxhash64("left", "length", part), F.lit(lots)).alias("lot")
    rows = rows.select("word", "n", "left", (length == F.col("length")).alias("wanted"), lot)
    found = rows.groupBy("left", "lot").applyInArrow(_near_words, "word STRING, n_near LONG, near STRING, near_n LONG")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.near", (-F.col("best.rank")).alias("near_n"))


def word_forms(words: DataFrame, letters: int = 5, least: int = 3, times: float = 2) -> DataFrame:
    """Each word of ``words`` (one row an occurrence) with the more common word it is a variant of.

    Words of at least ``letters`` letters that occur ``least`` times count. ``n`` is a word's number of
    occurrences, ``n_near`` that of near words. ``form`` is the most frequent near word, and ``form_n`` its
    number, if that is at least ``times`` a word's own; otherwise they are null. ``root`` is where the forms
    lead in the end, or the word itself. Null words are left out; no words give no rows.
    """
    counts = words.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    counts = kept_table(counts, "vocabulary")
    is_form = F.col("near_n") >= times * F.col("n")
    forms = kept_table(
        counts.join(near_words(counts), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n"),
        ),
        "word-forms",
    )
    # counts grow along forms, so these end; each round doubles the way that a root has come
    roots, left = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), True
    while left:
        roots = kept_table(roots, "word-roots").select("word", "root")
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = kept_table(roots.join(ahead, "root", "left"), "word-roots")
        left = not joined.where("next IS NOT NULL").isEmpty()
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))
    return forms.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
