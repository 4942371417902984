"""Token ids on disk as wavelet matrices: one compressed file a shard that can be searched as it is.

A shard keeps its ids as bit planes, highest bit first; after each plane the ids with a 0 come first,
then those with a 1. With the count of ones before each block, single tokens, occurrences of a token
and their places are found from a few blocks of each plane, without unpacking the shard.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopstat.llm.bpe import PieceEncoder
from shopstat.llm.frames import kept_table, text_slices
from shopstat.session import ship_package

MAGIC = b"WAVTOK01"
BLOCK_BITS = 1 << 18
# A shard is closed at the first document that brings it to this many ids.
SHARD_TOKENS = 4 << 20
END_ID = 0
# Bytes of text encoded at a time; pieces that occur again in them are looked up once.
ENCODED_BYTES = 8 << 20
# Encoded pieces that a Python worker remembers, and the memory they may take; when there are more, it starts anew.
HELD_PIECES, HELD_BYTES = 1_000_000, 64 << 20
# What stands in a file for a document without an id.
NO_ID = -(1 << 63)
# Pieces put into one text for the tokenizer; it takes about a third less time for these than for single or for thousands.
JOINED_PIECES = 100


def write_shard(ids: np.ndarray, doc_ids: np.ndarray, lengths: np.ndarray) -> bytes:
    """The file of one shard. Layout, little-endian: magic; counts of ids, documents and planes; for
    each document its id and number of ids; for each plane its number of zeros, then for each block
    the ones before it and its compressed size; then all blocks, plane by plane."""
    planes = max(1, int(ids.max()).bit_length()) if len(ids) else 1
    ids = ids.astype(np.uint16 if planes <= 16 else np.uint32)
    pack = zstandard.ZstdCompressor(level=1).compress
    zeros, directory, blocks = [], [], []
    for plane in range(planes - 1, -1, -1):
        ones = ids & ids.dtype.type(1 << plane) != 0
        bits = np.packbits(ones)
        before = 0
        for at in range(0, len(bits), BLOCK_BITS // 8):
            part = bits[at : at + BLOCK_BITS // 8]
            blocks.append(pack(part.tobytes()))
            directory += [before, len(blocks[-1])]
            before += int(np.bitwise_count(part).sum())
        zeros.append(len(ids) - before)
        ids = np.concatenate([ids.compress(~ones), ids.compress(ones)])
    head = struct.pack("<8sQQQ", MAGIC, len(ids), len(doc_ids), planes)
    tables = [np.asarray(x, "<i8").tobytes() for x in (doc_ids, lengths, zeros, directory)]
    return b"".join([head, *tables, *blocks])


class Shard:
    """Reads a shard's file; blocks are unpacked when they are needed."""

    def __init__(self, data: bytes):
        magic, self.size, docs, self.planes = struct.unpack_from("<8sQQQ", data)
        if magic != MAGIC:
            raise ValueError("not a shard of token ids")
        blocks = -(-self.size // BLOCK_BITS)
        table = np.frombuffer(data, "<i8", 2 * docs + self.planes * (1 + 2 * blocks), 32)
        self.doc_ids, self.lengths, self.zeros, directory = np.split(table, np.cumsum([docs, docs, self.planes]))
        self.before, sizes = directory.reshape(self.planes, blocks, 2).transpose(2, 0, 1)
        ends = 32 + table.nbytes + np.cumsum(sizes.reshape(-1)).reshape(sizes.shape)
        self.data, self.starts, self.ends = data, ends - sizes, ends
        self.unpack = zstandard.ZstdDecompressor().decompress
        self._block = lru_cache(maxsize=4 * self.planes)(self._read_block)

    def _read_block(self, plane: int, block: int) -> np.ndarray:
        packed = self.unpack(self.data[self.starts[plane, block] : self.ends[plane, block]])
        return np.unpackbits(np.frombuffer(packed, np.uint8), count=min(BLOCK_BITS, self.size - block * BLOCK_BITS)).astype(bool)

    def _ones(self, plane: int, at: int) -> int:
        """Ones of a plane before ``at``."""
        block, rest = divmod(at, BLOCK_BITS)
        if block == self.before.shape[1]:
            return self.size - int(self.zeros[plane])
        return int(self.before[plane, block]) + int(np.count_nonzero(self._block(plane, block)[:rest]))

    def token(self, at: int) -> int:
        """The id at a place."""
        found = 0
        for plane in range(self.planes):
            one = int(self._block(plane, at // BLOCK_BITS)[at % BLOCK_BITS])
            ones = self._ones(plane, at)
            at = int(self.zeros[plane]) + ones if one else at - ones
            found = found << 1 | one
        return found

    def _range(self, token: int, start: int, stop: int) -> tuple[int, int]:
        for plane in range(self.planes):
            first, last = self._ones(plane, start), self._ones(plane, stop)
            if token >> self.planes - 1 - plane & 1:
                start, stop = int(self.zeros[plane]) + first, int(self.zeros[plane]) + last
            else:
                start, stop = start - first, stop - last
        return start, stop

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often an id occurs from ``start`` up to ``stop``."""
        if token >> self.planes:
            return 0
        first, last = self._range(token, start, self.size if stop is None else stop)
        return last - first

    def _select(self, plane: int, one: int, rank: int) -> int:
        """The place of the 0 or 1 that has ``rank`` such bits before it in its plane."""
        before = self.before[plane] if one else np.arange(self.before.shape[1]) * BLOCK_BITS - self.before[plane]
        block = int(np.searchsorted(before, rank, side="right")) - 1
        return block * BLOCK_BITS + int(np.flatnonzero(self._block(plane, block) == bool(one))[rank - int(before[block])])

    def place(self, token: int, rank: int) -> int:
        """Where an id occurs for the time ``rank`` (from 0)."""
        if not 0 <= rank < self.count(token):
            raise IndexError("the id occurs less often")
        at = self._range(token, 0, self.size)[0] + rank
        for plane in range(self.planes - 1, -1, -1):
            one = token >> self.planes - 1 - plane & 1
            at = self._select(plane, one, at - int(self.zeros[plane]) if one else at)
        return at

    def tokens(self) -> np.ndarray:
        """All ids in order, put together from the lowest plane up."""
        kind = np.uint16 if self.planes <= 16 else np.uint32
        found = np.zeros(self.size, kind)
        for plane in range(self.planes - 1, -1, -1):
            ones = np.concatenate([self._read_block(plane, b) for b in range(self.before.shape[1])] or [np.zeros(0, bool)])
            order, zeros = np.empty(self.size, kind), int(self.zeros[plane])
            order[np.flatnonzero(~ones)] = found[:zeros]
            order[np.flatnonzero(ones)] = found[zeros:] | kind(1 << self.planes - 1 - plane)
            found = order
        return found


class LibraryTextEncoder(PieceEncoder):
    """Encodes distinct pieces with the tokenizers library, many in one text."""

    def __init__(self, tokenizer_text: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_text)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        super().__init__({t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()})
        names = self.tokenizer.get_vocab()
        self.lengths = np.zeros(1 + max(names.values()), np.int64)
        for name, i in names.items():
            self.lengths[i] = len(name)  # one letter stands for one byte

        self._forget()

    def _forget(self) -> None:
        self.pieces = pa.array([], pa.large_string())
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _library_ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, np.uint32) for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        """Encode pieces not met before and return their places among those remembered."""
        # A piece that is empty or ends in white space would not stay apart from the next one in a text.
        loose = pc.match_substring_regex(pieces, r"^$|[\s\pZ\x{1c}-\x{1f}\x{85}]$")
        alone, joined = pieces.filter(loose), pieces.filter(pc.invert(loose))
        names = joined.to_pylist()
        texts = [" " + " ".join(names[at : at + JOINED_PIECES]) for at in range(0, len(names), JOINED_PIECES)]
        ids = np.concatenate([np.zeros(0, np.uint32), *self._library_ids(texts)])
        size = np.cumsum(np.asarray(pc.binary_length(joined), dtype=np.int64) + 1)
        ends = np.searchsorted(np.cumsum(self.lengths[ids]), size) + 1
        single = self._library_ids([" " + p for p in alone.to_pylist()])
        more = len(ids) + np.cumsum([len(x) for x in single], dtype=np.int64)
        place = np.empty(len(pieces), np.int64)
        place[np.argsort(np.asarray(loose), kind="stable")] = len(self.pieces) + np.arange(len(pieces))
        self.ends = np.concatenate([self.ends, len(self.ids) + ends, len(self.ids) + more])
        self.ids = np.concatenate([self.ids, ids, *single])
        self.pieces = pa.concat_arrays([self.pieces, joined, alone])
        return place

    def spaced_ids(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if len(self.pieces) > HELD_PIECES or self.pieces.nbytes + self.ids.nbytes > HELD_BYTES:
            self._forget()
        found = pc.index_in(pieces, value_set=self.pieces)
        at = np.array(pc.fill_null(found, -1), dtype=np.int64)
        if found.null_count:
            at[at < 0] = self._learn(pieces.filter(found.is_null()))
        return self.ids, self.ends[at], self.ends[at + 1] - self.ends[at]

    def encode_pieces(self, pieces: list[str]) -> Iterator[tuple[str, bytes]]:
        spaced = [p for p in pieces if p[:1] == " "]
        ids, starts, lengths = self.spaced_ids(pa.array([p[1:] for p in spaced], pa.large_string()))
        for piece, start, length in zip(spaced, starts.tolist(), lengths.tolist()):
            yield piece, ids[start : start + length].tobytes()
        others = [p for p in pieces if p[:1] != " "]
        for piece, found in zip(others, self._library_ids(others)):
            yield piece, found.tobytes()


@lru_cache(maxsize=1)
def library_encoder(tokenizer_text: str) -> LibraryTextEncoder:
    """One encoder for all tasks that a Python worker runs in turn."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    return LibraryTextEncoder(tokenizer_text)


def write_token_shards(docs: DataFrame, tokenizer_text: str, folder: str, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into shard files in ``folder``, in ascending order of ``doc_id``.

    Each document's ids are followed by END_ID; a null or empty text is just that. Documents without a
    ``doc_id`` come first and are read back without one. Returns one row a
    shard: ``part`` and ``number``, which give the shards' order, ``path`` and ``n_tokens``. A file is written
    under a name of its own and then renamed, so a repeated task leaves one whole file. ``folder`` must
    be open to all executors.
    """
    ship_package(docs.sparkSession)

    def save(path: str, data: bytes) -> None:
        system, name = pafs.FileSystem.from_uri(path)
        system.create_dir(name.rpartition("/")[0], recursive=True)
        own = f"{name}.{uuid.uuid4().hex}"
        with system.open_output_stream(own) as out:
            out.write(data)
        system.move(own, name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer_text)
        ids: list[np.ndarray] = []
        doc_ids: list[np.ndarray] = []
        lengths: list[np.ndarray] = []
        held = number = part = 0

        def close() -> pa.RecordBatch:
            nonlocal held, number
            path = f"{folder}/shard-{part:06d}-{number:06d}.wavelet"
            save(path, write_shard(*map(np.concatenate, (ids, doc_ids, lengths))))
            row = pa.RecordBatch.from_pylist([{"part": part, "number": number, "path": path, "n_tokens": held}])
            held, number = 0, number + 1
            for x in (ids, doc_ids, lengths):
                x.clear()
            return row

        for batch, texts in text_slices(batches, ENCODED_BYTES):
            part = batch.column(2)[0].as_py()
            found, at = encoder.encode(texts)
            ids.append(np.insert(found.astype(np.uint32), at[1:], END_ID))
            doc_ids.append(pc.fill_null(batch.column(0), NO_ID).to_numpy())
            lengths.append(np.diff(at) + 1)
            held += len(ids[-1])
            if held >= shard_tokens:
                yield close()
        if held:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.withColumn("part", F.spark_partition_id()).mapInArrow(run, "part LONG, number LONG, path STRING, n_tokens LONG")


def read_token_shards(shards: DataFrame) -> DataFrame:
    """Documents of the ``shards`` that ``write_token_shards`` returned: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` with the end id, and ``ids_crc32`` of its ids as unsigned 32-bit integers."""
    ship_package(shards.sparkSession)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    start = F.col("before") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))
    placed = shards.join(parts, "part").select("path", start.alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                system, name = pafs.FileSystem.from_uri(path)
                with system.open_input_stream(name) as file:
                    shard = Shard(file.read())
                ends = np.cumsum(shard.lengths)
                raw = memoryview(shard.tokens().astype("<u4").tobytes())
                sums = [zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), shard.lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard.doc_ids, mask=shard.doc_ids == NO_ID), *(pa.array(x, pa.int64()) for x in (start + ends - shard.lengths, shard.lengths, sums))],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    tasks = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a number, so that small rows are not put together
    return placed.repartition(tasks, "path").mapInArrow(run, "doc_id LONG, start LONG, n_tokens LONG, ids_crc32 LONG")


def token_shards(docs: DataFrame, tokenizer_text: str, folder: str) -> DataFrame:
    """Write ``docs`` as token shards in ``folder`` and return what the files hold, one row a document."""
    return read_token_shards(kept_table(write_token_shards(docs, tokenizer_text, folder), "token-shards"))
