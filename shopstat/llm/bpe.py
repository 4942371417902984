"""Byte-pair encoding by one walk over a trie of the distinct words, and decoding.

A byte-pair encoding has one property that the walk rests on: the encoding of a prefix is fixed by
its last token, because what precedes that token is again the encoding of a shorter prefix. So each
trie node needs only the last token of its path, found from the states above it, and words that
share a prefix share its states. Texts are never compared with each other and nothing is shuffled:
every task splits its texts into words and walks the trie of the words it has not met before.
"""

from __future__ import annotations

import gc
import hashlib
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from shopstat.llm.frames import spread, text_slices
from shopstat.session import ship_package

# The split pattern of the byte-level vocabularies that this module reads.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Memory that a Python worker gives to pieces already encoded, each with this much beside its text and ids; when it is full, it starts anew.
HELD_BYTES, PIECE_BYTES = 64 << 20, 200
NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The letters by which vocabulary files write bytes: printable Latin-1 as itself, the others from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens as bytes, merges by rank, and the special strings of a byte-level BPE file."""

    def __init__(self, text: str):
        file = json.loads(text)
        split = file.get("pre_tokenizer") or {}
        if file.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
            raise ValueError("not a byte-level vocabulary without normalizer and with the usual split pattern")
        letters = byte_letters()
        ids = file["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        size = 1 + max(chain(ids.values(), self.special.values()))
        self.bytes: list[bytes] = [b""] * size
        for token, i in ids.items():
            self.bytes[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.parts: dict[int, tuple[int, int, int]] = {}  # token: rank of its merge, left part, right part
        self.ranks: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(file["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = ids[left], ids[right]
            self.ranks[pair] = rank
            self.parts.setdefault(ids[left + right], (rank, *pair))
        self.ids = [i for token, i in ids.items() if token not in self.special]
        self.joined = np.frombuffer(b"".join(self.bytes), np.uint8)
        self.lengths = np.fromiter(map(len, self.bytes), np.int64, size)
        self.offsets = np.cumsum(self.lengths) - self.lengths

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes behind ``ids``, one after the other."""
        return self.joined[spread(self.offsets[ids], self.lengths[ids])]


class TrieEncoder:
    """Encodes distinct words of bytes, sharing the work on common prefixes."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        # An automaton over the tokens: a state is the longest token prefix that the bytes read so
        # far end in, and ending[state] has the tokens they end in, longest first, as (token, length).
        self.step: dict[int, int] = {}  # state * 256 + byte -> state
        own = [-1]
        for token in vocabulary.ids:
            node = 0
            for byte in vocabulary.bytes[token]:
                key = node << 8 | byte
                if key not in self.step:
                    self.step[key] = len(own)
                    own.append(-1)
                node = self.step[key]
            own[node] = token
        self.shorter = [0] * len(own)
        self.ending: list[tuple[tuple[int, int], ...]] = [()] * len(own)
        self.sizes = lengths = vocabulary.lengths.tolist()
        level = [(0, key & 255, node) for key, node in self.step.items() if key < 256]
        children: dict[int, list[tuple[int, int]]] = {}
        for key, node in self.step.items():
            children.setdefault(key >> 8, []).append((key & 255, node))
        while level:
            for parent, byte, node in level:
                self.shorter[node] = self.follow(self.shorter[parent], byte) if parent else 0
                found = self.ending[self.shorter[node]]
                self.ending[node] = ((own[node], lengths[own[node]]), *found) if own[node] >= 0 else found
            level = [(node, byte, child) for _, _, node in level for byte, child in children.get(node, ())]
        self.known: dict[int, bool] = {}

    def follow(self, state: int, byte: int) -> int:
        """The state after one more byte; remembered, so that it is looked up once."""
        key = at = state << 8 | byte
        while at not in self.step and at > 255:
            at = self.shorter[at >> 8] << 8 | byte
        found = self.step.get(at, 0)
        if key > 255:
            self.step[key] = found
        return found

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """What stands at one edge of ``token`` while it forms: (part, rank of the merge that ends it)."""
        out, until = [], NEVER
        while True:
            out.append((token, until))
            if token not in self.vocabulary.parts:
                return out
            until, *sides = self.vocabulary.parts[token]
            token = sides[side]

    def stays_apart(self, left: int, right: int) -> bool:
        """True if the merges on the joined bytes of two tokens end in just these two.

        They do unless a part at the left token's right edge merges with a part at the right
        token's left edge before either goes into its own token. Of equal merges the left one is first.
        """
        key = left << 32 | right
        if key not in self.known:
            ranks = self.vocabulary.ranks
            ends = self.edge(right, 0)
            self.known[key] = not any(
                rank < a_until and rank <= b_until
                for a, a_until in self.edge(left, 1)
                for b, b_until in ends
                if (rank := ranks.get((a, b), NEVER)) < NEVER
            )
        return self.known[key]

    def encode(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """(word, ids) of distinct words, in sorted order: the order of a depth-first walk of their trie.

        The path to the word at hand is kept as one state a byte: the automaton's state and the last
        token of the prefix that ends there. The next word keeps the states of the prefix that both
        share and adds its own.
        """
        step, ending, known = self.step, self.ending, self.known
        last, states = [0], [0]
        before = b""
        for word in sorted(words):
            depth = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                depth += 1
            del last[depth + 1 :], states[depth + 1 :]
            state = states[depth]
            for at in range(depth + 1, len(word) + 1):
                byte = word[at - 1]
                after = step.get(state << 8 | byte)
                state = self.follow(state, byte) if after is None else after
                for token, length in ending[state]:
                    if length == at:
                        break
                    left = last[at - length]
                    apart = known.get(left << 32 | token)
                    if self.stays_apart(left, token) if apart is None else apart:
                        break
                last.append(token)
                states.append(state)
            ids, at = [], len(word)
            while at:
                ids.append(last[at])
                at -= self.sizes[last[at]]
            before = word
            yield word, ids[::-1]


class PieceEncoder:
    """Encodes whole texts through their distinct pieces.

    A piece begins at each space that a visible character follows; the split pattern always starts
    a word there, so pieces are encoded on their own. ``encode_pieces`` is what subclasses supply.
    """

    def __init__(self, special: dict[str, int]):
        self.special = special
        names = "|".join(regex.escape(s) for s in special)
        # A space before white space, or a special string: such texts are split one by one.
        self.odd = r" [\s\pZ\x{1c}-\x{1f}\x{85}]" + (f"|{names}" if names else "")
        self.special_split = regex.compile(f"({names})" if names else "(?!)")
        self.piece_split = regex.compile(r" (?=[^\s\x1c-\x1f])")
        self.cache: dict[str, bytes] = {}
        self.held = 0

    def encode_pieces(self, pieces: list[str]) -> Iterable[tuple[str, bytes]]:
        """Each distinct piece and its ids, as bytes of unsigned 32-bit integers."""
        raise NotImplementedError

    def ids_of(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece as bytes of unsigned 32-bit integers."""
        if self.held > HELD_BYTES:
            self.cache.clear()
            self.held = 0
        new = dict(self.encode_pieces([p for p in set(pieces) if p not in self.cache]))
        self.held += PIECE_BYTES * len(new) + sum(map(len, new)) + sum(map(len, new.values()))
        self.cache.update(new)
        return list(map(self.cache.__getitem__, pieces))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and where each text begins and ends in them."""
        odd = np.asarray(pc.match_substring_regex(texts, self.odd))
        if not odd.any():
            return self._encode_plain(texts)
        plain_ids, plain_at = self._encode_plain(texts.filter(pa.array(~odd)))
        odd_ids = [self._encode_odd(t) for t in texts.filter(pa.array(odd)).to_pylist()]
        ids, lengths = np.concatenate([plain_ids, *odd_ids]), np.empty(len(texts), np.int64)
        lengths[~odd], lengths[odd] = np.diff(plain_at), [len(x) for x in odd_ids]
        begin = np.empty(len(texts), np.int64)
        begin[~odd] = plain_at[:-1]
        begin[odd] = len(plain_ids) + np.cumsum(lengths[odd]) - lengths[odd]
        return ids[spread(begin, lengths)], np.concatenate([[0], np.cumsum(lengths)])

    def spaced_ids(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array of ids, and where in it those of each piece, with a space before it, start and how many they are."""
        found = self.ids_of([" " + p for p in pieces.to_pylist()])
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        return np.frombuffer(b"".join(found), "<u4"), np.cumsum(lengths) - lengths, lengths

    def _encode_plain(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        split = pc.split_pattern(texts, " ")
        bounds = np.asarray(split.offsets, dtype=np.int64)
        coded = split.flatten().dictionary_encode()
        bounds = bounds - bounds[0]
        heads = coded.take(pa.array(bounds[:-1])).to_pylist() if len(texts) else []
        names = sorted(set(heads))  # a text's first piece has no space before it
        ids, starts, lengths = self.spaced_ids(coded.dictionary)
        first = self.ids_of(names)
        first_lengths = np.fromiter(map(len, first), np.int64, len(first)) // 4
        place = dict(zip(names, range(len(starts), len(starts) + len(names))))
        which = np.array(coded.indices, dtype=np.int64)
        which[bounds[:-1]] = [place[h] for h in heads]
        starts = np.concatenate([starts, len(ids) + np.cumsum(first_lengths) - first_lengths])[which]
        lengths = np.concatenate([lengths, first_lengths])[which]
        ids = np.concatenate([ids, np.frombuffer(b"".join(first), "<u4")])
        return ids[spread(starts, lengths)], np.concatenate([[0], np.cumsum(lengths)])[bounds]

    def _encode_odd(self, text: str) -> np.ndarray:
        out: list[bytes] = []
        for part in self.special_split.split(text):
            if part in self.special:
                out.append(np.array([self.special[part]], "<u4").tobytes())
            elif part:
                head, *rest = self.piece_split.split(part)
                out += self.ids_of([head, *(" " + p for p in rest)])
        return np.frombuffer(b"".join(out), "<u4")


class TrieTextEncoder(PieceEncoder):
    def __init__(self, vocabulary: Vocabulary):
        super().__init__(vocabulary.special)
        self.trie = TrieEncoder(vocabulary)
        self.words = regex.compile(WORD_PATTERN)
        self.raw_ids = [i.to_bytes(4, "little") for i in range(len(vocabulary.bytes))]

    def encode_pieces(self, pieces: list[str]) -> Iterator[tuple[str, bytes]]:
        split = list(map(self.words.findall, pieces))
        raw, encode = self.raw_ids.__getitem__, str.encode
        ids = {word: b"".join(map(raw, found)) for word, found in self.trie.encode(map(encode, set(chain.from_iterable(split))))}
        for piece, words in zip(pieces, split):
            yield piece, b"".join([ids[w.encode()] for w in words])


@lru_cache(maxsize=1)
def trie_text_encoder(tokenizer_text: str) -> TrieTextEncoder:
    """One encoder for all tasks that a Python worker runs in turn."""
    encoder = TrieTextEncoder(Vocabulary(tokenizer_text))
    gc.freeze()  # its tables live as long as the worker; the collector need not visit them again and again
    return encoder


def round_trips(docs: DataFrame, tokenizer_text: str) -> DataFrame:
    """Encode every text, decode the ids, and return sizes and digests of both.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null text counts as empty:
    no ids. Equal texts and repeated rows each get their own row. The vocabulary file's content goes
    to the tasks with the job, so executors need no copy of the file.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = trie_text_encoder(tokenizer_text)
        vocabulary = encoder.trie.vocabulary
        for batch, texts in text_slices(batches):
            ids, at = encoder.encode(texts)
            raw = memoryview(ids.astype("<u4").tobytes())
            back, ends = memoryview(vocabulary.decode(ids).tobytes()), np.concatenate([[0], np.cumsum(vocabulary.lengths[ids])])[at]
            decoded = (str(back[a:b], "utf-8", "replace") for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.diff(at)),
                    pa.array([hashlib.sha256(raw[4 * a : 4 * b]).hexdigest() for a, b in zip(at[:-1].tolist(), at[1:].tolist())]),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in decoded]),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id LONG, n_tokens LONG, ids_sha256 STRING, decoded_sha256 STRING")


def encode_texts(docs: DataFrame, tokenizer_text: str) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) as ``doc_id`` and ``ids``, the text's token ids in order."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = trie_text_encoder(tokenizer_text)
        for batch, texts in text_slices(batches):
            ids, at = encoder.encode(texts)
            lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id LONG, ids ARRAY<INT>")


def decode_texts(encoded: DataFrame, tokenizer_text: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) as ``doc_id`` and ``text``; bytes that are no UTF-8 become U+FFFD."""
    ship_package(encoded.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = trie_text_encoder(tokenizer_text).trie.vocabulary
        for batch in batches:
            texts = [str(vocabulary.decode(np.array(x or [], np.int64)).tobytes(), "utf-8", "replace") for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id LONG, text STRING")
