"""The trie of conversations that begin alike: who shares which first turns, and what sharing them saves.

Conversations are sorted by the digests of their turns. Between neighbours in that order lies an edge,
as deep as the turns they have in common. Joining neighbours along these edges, deepest first, with a
union-find builds the trie: where two groups meet, the trie branches. The order is cut into runs, and
each run makes its own forest. Nodes that reach a run's border are contracted to sums, and the sums of
all runs are added up by node.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstat.llm.frames import kept_table, spread
from shopstat.llm.mixing import word_count
from shopstat.session import ship_package

DIGEST = 16  # bytes of a turn's digest
RUN_TURNS = 1_000_000  # turns that a run holds on average, at most
LIST_BITS = 16  # so many last bits may differ between ids that are joined to one text before members are hashed

NODE = "conv_id LONG, depth LONG, parent_conv_id LONG, n_convs LONG, n_children LONG, n_leaves LONG, saved_tokens LONG, ends_sha256 STRING"
NO_MEMBERS = sha256().hexdigest()


def turn_digests(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, the ``digest`` of role and text, and ``n_words`` of each row; null role or text is empty."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    whole = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return turns.select("conv_id", "turn", F.unhex(F.md5(whole)).alias("digest"), word_count().alias("n_words"))


def _paths(digests: DataFrame, members: DataFrame | None) -> DataFrame:
    """One row a conversation: its digests in order, end to end, and the words of its turns."""
    digests = digests.where("conv_id IS NOT NULL").select("conv_id", F.struct("turn", "digest", "n_words").alias("own"))
    if members is not None:
        digests = digests.unionByName(members.where("conv_id IS NOT NULL").select("conv_id").distinct(), allowMissingColumns=True)
    own = F.sort_array(F.collect_list("own"))
    path = F.unhex(F.array_join(F.transform("own", lambda t: F.hex(t["digest"])), ""))
    return digests.groupBy("conv_id").agg(own.alias("own")).select("conv_id", path.alias("path"), F.col("own.n_words").alias("words"))


def _distinct_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From lists of members sorted by path and id, one row a path with the hash of all its members' ids."""
    schema = pa.schema([("path", pa.binary()), ("words", pa.list_(pa.int64())), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends", pa.string())])
    path = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["path"] == path:
                hashed.update(b",")
                last["n_convs"] += row["n_convs"]
            else:
                if path is not None:
                    done.append({**last, "ends": hashed.hexdigest()})
                path, last, hashed = row["path"], row, sha256()
            hashed.update(row["ids"].encode())
        yield pa.RecordBatch.from_pylist(done, schema)
    if path is not None:
        yield pa.RecordBatch.from_pylist([{**last, "ends": hashed.hexdigest()}], schema)


def _shared(data: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many digests agree from places ``a`` and ``b`` on, up to ``most``; ``data`` has two numbers a digest."""
    out, full = most.copy(), np.flatnonzero(most)
    if len(full):
        lengths = most[full]
        same = (data[spread(a[full], lengths)] == data[spread(b[full], lengths)]).all(axis=1)
        begin = np.cumsum(lengths) - lengths
        place = np.arange(len(same)) - np.repeat(begin, lengths)
        out[full] = np.minimum(lengths, np.minimum.reduceat(np.where(same, len(same), place), begin))
    return out


def _digest_rows(paths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The digests of binary paths as pairs of numbers, and where each path begins and ends in them."""
    ends = np.cumsum([0, *(len(p) // DIGEST for p in paths.to_pylist())])
    return np.frombuffer(b"".join(paths.to_pylist()), np.uint64).reshape(-1, 2), ends


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``shared``: the turns that ``path`` has in common with ``before``; -1 where there is none."""
    for batch in batches:
        left, right = (batch.column(name) for name in ("before", "path"))
        data, ends = _digest_rows(pa.concat_arrays([left.fill_null(b""), right]))
        n = batch.num_rows
        lengths = np.diff(ends)
        shared = _shared(data, ends[:n], ends[n:-1], np.minimum(lengths[:n], lengths[n:]))
        shared[left.is_null().to_numpy(zero_copy_only=False)] = -1
        yield pa.RecordBatch.from_arrays([batch.column("run"), pa.array(shared, pa.int64())], ["run", "shared"])


def merge_neighbours(lengths: list[int], shared: list[int], ids: list[int]) -> tuple[list[list[int]], np.ndarray]:
    """The branching nodes over sorted paths, from a union-find along the edges between neighbours.

    ``lengths`` has the depth of each path, ``shared`` the depth of the edge before it, ``ids`` its
    smallest member. Returned are, for each node, its depth, first and last path, smallest member and
    number of children; and the parent of each node (-1 for the top). Node ``i`` is path ``i`` to
    begin with. Edges of one depth are taken from left to right, so only the left group can already
    end at that depth.
    """
    nodes = [[depth, i, i, ids[i], 0] for i, depth in enumerate(lengths)]
    parent = [-1] * len(nodes)
    group, top = list(range(len(nodes))), list(range(len(nodes)))  # union-find over paths; the top node of each group

    def find(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    edges = np.asarray(shared[1:], dtype=np.int64)
    for i in (np.argsort(-edges, kind="stable") + 1).tolist():
        left, right = find(i - 1), find(i)
        a, b = top[left], top[right]
        if nodes[a][0] != shared[i]:
            parent[a] = len(nodes)
            nodes.append([shared[i], nodes[a][1], 0, nodes[a][3], 1])
            parent.append(-1)
            a = parent[a]
        node = nodes[a]
        parent[b] = a
        node[2], node[3], node[4] = nodes[b][2], min(node[3], nodes[b][3]), node[4] + 1
        if left < right:
            group[right], top[left] = left, a
        else:
            group[left], top[right] = right, a
    return nodes, np.array(parent)


def _prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """A key for each of the first ``depth`` + 1 prefixes of a path."""
    hashed, keys = md5(), [md5().digest()]
    for at in range(0, depth * DIGEST, DIGEST):
        hashed.update(path[at : at + DIGEST])
        keys.append(hashed.copy().digest())
    return keys


def _forest(run: pa.Table) -> pa.Table:
    """All nodes over one run of paths; those that reach into a neighbouring run have a ``key`` and only this run's part of the sums."""
    run = run.sort_by("path").combine_chunks()
    paths = run["path"].combine_chunks()
    n, (data, at) = len(paths), _digest_rows(paths)
    before, after = run["before"][0].as_py(), run["after"][0].as_py()
    lengths = np.diff(at)
    shared = np.zeros(n, np.int64)
    shared[1:] = _shared(data, at[:-2], at[1:-1], np.minimum(lengths[:-1], lengths[1:]))
    ids, convs = run["conv_id"].to_numpy(), run["n_convs"].to_numpy()
    found, parent = merge_neighbours(lengths.tolist(), shared.tolist(), ids.tolist())
    depth, first, last, lowest, children = np.array(found, dtype=np.int64).T

    # words[at[i] + i + d] are the words in the first d turns of path i
    flat = np.concatenate([[0], np.cumsum(run["words"].combine_chunks().flatten().to_numpy())])
    words = flat[spread(at[:-1], lengths + 1)] - np.repeat(flat[at[:-1]], lengths + 1)
    place = at[:-1] + np.arange(n)
    whole = words[place + lengths]
    leaf = np.append(shared[1:], max(after, 0)) < lengths
    leaf[-1] |= after < 0
    sums = [np.concatenate([[0], np.cumsum(x)]) for x in (convs, leaf, convs * whole, whole - words[place + shared])]

    # a node stands for all depths from below its parent down to its own
    above = np.where(parent >= 0, depth[parent], -1)
    node = np.repeat(np.arange(len(depth)), depth - above)
    level = spread(above + 1, depth - above)
    lo, hi = first[node], last[node]
    total, leaves, read, new = (s[hi + 1] - s[lo] for s in sums)
    upto = words[place[lo] + np.maximum(level - 1, 0)]
    new = new + words[place[lo] + shared[lo]] - upto  # the node's first path brings all turns from this level on
    own = level == depth[node]
    n_children = np.where(own, children[node], 1)
    at_left, at_right = (lo == 0) & (level <= before), (hi == n - 1) & (level <= after)
    # what the first path shares with the run before is counted there
    new = new - np.where(at_left, words[max(before, 0)] - upto, 0)
    n_children = n_children - ((lo == 0) & (level < before))

    keys = np.full(len(node), None, object)
    for side, path, border in ((at_left, paths[0].as_py(), before), (at_right, paths[-1].as_py(), after)):
        if side.any():
            keys[side] = np.array([*_prefix_keys(path, border), None], object)[level[side]]
    row_of = np.cumsum(depth - above) - 1  # the row of each node at its own depth
    top = level == above[node] + 1
    up = np.where(top, row_of[parent[node]], np.arange(len(node)) - 1)
    root = level == 0
    parent_key = np.where(root, None, keys[up])
    parent_id = pa.array(lowest[node[up]], pa.int64(), mask=root | np.not_equal(parent_key, None))
    ends = np.where(own & (lengths[lo] == level), run["ends"].to_numpy()[lo], NO_MEMBERS)
    return pa.table({
        "conv_id": lowest[node], "depth": level, "parent_conv_id": parent_id, "n_convs": total, "n_children": n_children,
        "n_leaves": leaves, "saved_tokens": read - total * upto - new, "ends_sha256": pa.array(ends, pa.string()),
        "key": pa.array(keys, pa.binary()), "parent_key": pa.array(parent_key, pa.binary()),
    })


def trie_nodes(digests: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie over conversations given as ``turn_digests`` gives them.

    A node stands for the conversations whose first ``depth`` turns are the same; the root has depth 0
    and all of them. ``members`` may name conversations by ``conv_id`` that have no turns; they belong to
    the root alone. One row a node:

    - ``conv_id`` and ``depth`` name it: the smallest id in it, and its number of turns; ``parent_conv_id``
      is its parent's (root: null);
    - ``n_convs``, ``n_children``, ``n_leaves``: conversations in it, nodes just below, childless nodes below or at it;
    - ``saved_tokens``: words that need not be read again, at it and below, if each shared turn is read once;
    - ``ends_sha256``: SHA-256 of the ascending ids, joined by commas, of conversations that end here.

    Turns are ordered by ``turn``, null first, and equal ones by their digest. Repeated rows are turns of
    their own, rows without a ``conv_id`` belong to no conversation, and without conversations there are no nodes.
    """
    spark = digests.sparkSession
    ship_package(spark)
    lists = (
        _paths(digests, members).groupBy("path", F.shiftright("conv_id", LIST_BITS).alias("part"))
        .agg(F.any_value("words").alias("words"), F.sort_array(F.collect_list("conv_id")).alias("ids"))
        .select("path", "part", "words", F.col("ids")[0].alias("conv_id"), F.size("ids").cast("long").alias("n_convs"), F.array_join("ids", ",").alias("ids"))
    )
    lists = kept_table(lists, "conversation-paths")
    turns = lists.agg(F.sum(F.size("words"))).first()[0] or 0
    runs = max(int(spark.conf.get("spark.sql.shuffle.partitions")), turns // RUN_TURNS + 1)
    paths = (
        lists.repartitionByRange(runs, "path").sortWithinPartitions("path", "part")
        .mapInArrow(_distinct_paths, "path BINARY, words ARRAY<LONG>, conv_id LONG, n_convs LONG, ends STRING")
    )
    paths = kept_table(paths.withColumn("run", F.spark_partition_id()), "distinct-conversations")
    order = Window.orderBy("run")
    borders = paths.groupBy("run").agg(F.min("path").alias("path"), F.max("path").alias("last")).select("run", "path", F.lag("last").over(order).alias("before"))
    borders = kept_table(borders.mapInArrow(_borders, "run INT, shared LONG"), "run-borders")
    borders = borders.select("run", F.col("shared").alias("before"), F.lead("shared", 1, -1).over(order).alias("after"))
    nodes = paths.join(F.broadcast(borders), "run").groupBy("run").applyInArrow(_forest, f"{NODE}, key BINARY, parent_key BINARY")
    nodes = kept_table(nodes, "conversation-forests")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    members_hash = F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_MEMBERS, F.col("ends_sha256"))), F.lit(NO_MEMBERS))
    joint = kept_table(
        nodes.where("key IS NOT NULL").groupBy("key", "parent_key", "depth")
        .agg(F.min("conv_id").alias("conv_id"), *sums, members_hash.alias("ends_sha256")),
        "joint-nodes",
    )
    columns = [c.split()[0] for c in NODE.split(", ")]
    own = nodes.where("key IS NULL")
    below = own.where("parent_key IS NOT NULL").drop("parent_conv_id", "key").unionByName(joint.drop("key"))
    named = below.join(joint.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")), "parent_key", "left")
    return own.where("parent_key IS NULL").select(*columns).union(named.select(*columns))


def conversation_trie(turns: DataFrame) -> DataFrame:
    """``trie_nodes`` of a table of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored."""
    return trie_nodes(turn_digests(turns))
