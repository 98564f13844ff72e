"""Prefix trie of conversations: what a shared-prefix cache would save.

Conversations are sorted by their turns and cut into ranges.  Only a node whose conversations reach
over a cut cannot be finished within one range, and every such node lies on the path of a range's
first conversation.  These paths form the skeleton, a small trie that every task gets.  One pass over
each sorted range finishes all its other nodes; for skeleton nodes it returns partial sums, which are
added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.batches import prepare_session

PATH = "conv_id bigint, path array<struct<turn: binary, words: int>>"
NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
IDS_AT_ONCE = 1 << 14
_FOUND = pa.schema(
    [
        ("skeleton", pa.int32()),  # the node's number in the skeleton; null for a finished node
        ("parent", pa.int32()),  # the parent's number in the skeleton, if it is in there
        *((name, pa.int64()) for name in NODE_COLUMNS[:-1]),
        ("ends_sha256", pa.string()),
        ("ends", pa.string()),  # ids of conversations that end at a skeleton node
    ]
)


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """(conv_id, path): each conversation as its turns in order, a 16-byte key and a word count each.

    Equal turns (role and text) have equal keys; a null role or text counts as empty.  Turns are
    ordered by ``turn``, null first; those that share a number by role and the start of their text.
    Repeated rows are repeated turns.  Texts are not moved between machines.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    key = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("int")
    order = (F.col("turn").alias("at"), role.alias("role"), F.substring(text, 1, 32).alias("start"))
    turns = F.sort_array(F.collect_list(F.struct(*order, key.alias("turn"), words.alias("words"))))
    path = F.transform(turns, lambda t: F.struct(t["turn"].alias("turn"), t["words"].alias("words")))
    return conversations.groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(path.alias("path"))


class _Node:
    """A trie node whose conversations are still being read."""

    __slots__ = ("turn", "words", "skeleton", "below", "convs", "first", "children", "leaves", "saved", "ends", "digest", "waiting")

    def __init__(self, turn: bytes, words: int, skeleton: tuple[int, dict] | None) -> None:
        self.turn, self.words = turn, words
        self.skeleton, self.below = skeleton or (None, {})
        self.convs = self.children = self.leaves = self.saved = 0
        self.first: int | None = None
        self.ends: list[int] = []
        self.digest = None
        self.waiting: list[list] = []  # finished children, which still lack this node's smallest id


def _skeleton(cuts: Iterable[tuple[list, list]]) -> tuple[list[dict], tuple[int, dict]]:
    """Nodes (parent, depth, words) and the trie {turn: (number, trie below)} of all paths that the
    two conversations at a cut share; the textless root is always node 0."""
    nodes, root = [{"parent": None, "depth": 0, "words": 0}], (0, {})
    for left, right in cuts:
        number, below = root
        for turn, words in (a for a, b in takewhile(lambda pair: pair[0][0] == pair[1][0], zip(left, right))):
            if turn not in below:
                nodes.append({"parent": number, "depth": nodes[number]["depth"] + 1, "words": words})
                below[turn] = (len(nodes) - 1, {})
            number, below = below[turn]
    return nodes, root


def _finish_range(root: tuple[int, dict]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One pass over a sorted range of conversations that returns its nodes in ``_FOUND``."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[list] = []
        opened: list[_Node] = []

        def flush_ends(node: _Node) -> None:
            ids = ",".join(map(str, node.ends))
            if node.skeleton is not None:
                rows.append([node.skeleton, None, node.ends[0], *[None] * 7, ids])
            elif node.digest is None:
                node.digest = hashlib.sha256(ids.encode())
            else:
                node.digest.update(f",{ids}".encode())
            node.ends = []

        def close() -> None:
            node, depth = opened.pop(), len(opened)
            if node.ends:
                flush_ends(node)
            if node.skeleton is not None:
                rows.append([node.skeleton, None, node.first, depth, None, node.convs, node.children, node.leaves, node.saved, None, None])
                return
            leaves = node.leaves if node.children else 1
            saved = node.saved + (node.convs - 1) * node.words
            digest = (node.digest or hashlib.sha256()).hexdigest()
            for row in node.waiting:
                row[4] = node.first
                rows.append(row)
            above = opened[-1]
            row = [None, above.skeleton, node.first, depth, None, node.convs, node.children, leaves, saved, digest, None]
            (rows if above.skeleton is not None else above.waiting).append(row)
            above.children, above.leaves, above.saved = above.children + 1, above.leaves + leaves, above.saved + saved
            above.convs, above.first = above.convs + node.convs, min(node.first, node.first if above.first is None else above.first)

        for batch in batches:
            paths = batch["path"]
            turns, words = paths.values.field("turn").to_pylist(), paths.values.field("words").to_pylist()
            offsets = paths.offsets.to_pylist()
            for conv, begin, end in zip(batch["conv_id"].to_pylist(), offsets, offsets[1:]):
                if not opened:
                    opened.append(_Node(b"", 0, root))
                shared = 0
                while shared < min(end - begin, len(opened) - 1) and opened[shared + 1].turn == turns[begin + shared]:
                    shared += 1
                while len(opened) > shared + 1:
                    close()
                for k in range(begin + shared, end):
                    opened.append(_Node(turns[k], words[k], opened[-1].below.get(turns[k])))
                last = opened[-1]
                last.convs, last.first = last.convs + 1, conv if last.first is None else min(conv, last.first)
                last.ends.append(conv)
                if len(last.ends) >= IDS_AT_ONCE:
                    flush_ends(last)
            if len(rows) >= IDS_AT_ONCE:
                yield _batch(rows)
                rows.clear()
        while opened:
            close()
        yield _batch(rows)

    return found


def _batch(rows: list[list]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(_FOUND)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _FOUND)], _FOUND)


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each skeleton node, read piece by piece in order."""
    names, digests = [], []
    for batch in batches:
        for skeleton, ends in zip(batch["skeleton"].to_pylist(), batch["ends"].to_pylist()):
            if names and names[-1] == skeleton:
                digests[-1].update(b",")
            else:
                names.append(skeleton)
                digests.append(hashlib.sha256())
            digests[-1].update(ends.encode())
    yield pa.record_batch({"skeleton": pa.array(names, pa.int32()), "digest": pa.array([d.hexdigest() for d in digests], pa.string())})


def _complete_skeleton(nodes: list[dict], sums: dict[int, dict], digests: dict[int, str]) -> list[tuple]:
    """Rows (skeleton number, NODE_COLUMNS) from the added-up parts of skeleton nodes; children come after their parents,
    so going backwards each node is complete before it is added to its parent."""
    totals = [dict(sums.get(k, {"first": None, "convs": 0, "children": 0, "leaves": 0, "saved": 0})) for k in range(len(nodes))]
    for k in range(len(nodes) - 1, -1, -1):
        node, total = nodes[k], totals[k]
        total["leaves"] = total["leaves"] if total["children"] else 1
        total["saved"] += (total["convs"] - 1) * node["words"]
        if k:
            above = totals[node["parent"]]
            above["first"] = min(total["first"], total["first"] if above["first"] is None else above["first"])
            above["children"] += 1
            for name in ("convs", "leaves", "saved"):
                above[name] += total[name]
    nothing = hashlib.sha256().hexdigest()
    return [
        (k, t["first"], n["depth"], None if n["parent"] is None else totals[n["parent"]]["first"], t["convs"], t["children"], t["leaves"], t["saved"], digests.get(k, nothing))
        for k, (n, t) in enumerate(zip(nodes, totals))
    ]


def prefix_trie(paths: DataFrame) -> DataFrame:
    """All nodes of the trie of ``conversation_paths``, one row each with ``NODE_COLUMNS``.

    A node is a distinct sequence of first turns; its members are the conversations that start with
    it.  It is named by its smallest member and ``depth``; ``saved_tokens`` are the words that need no
    second reading below and at it, and ``ends_sha256`` covers the ids of members that end there.
    Conversations without turns end at the root.  Without conversations there are no nodes.

    The driver holds the skeleton only: at most one conversation's path per partition.  Equal
    conversations are told apart by id when ranges are cut, so many copies of one spread over tasks.
    """
    spark = paths.sparkSession
    prepare_session(spark)
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    order = (F.col("path.turn"), F.col("conv_id"))
    ordered = paths.select("conv_id", "path").repartitionByRange(ranges, *order).sortWithinPartitions(*order).checkpoint()
    place = F.struct(F.col("path.turn").alias("turns"), "conv_id", "path")
    edges = ordered.groupBy(F.spark_partition_id().alias("range")).agg(F.min(place).alias("low"), F.max(place).alias("high"))
    edges = edges.select("range", "low.path", F.col("high.path").alias("last")).orderBy("range").collect()
    if not edges:
        return spark.createDataFrame([], "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string")
    nodes, root = _skeleton((a["last"], b["path"]) for a, b in pairwise(edges))
    types = {pa.int32(): "int", pa.int64(): "bigint", pa.string(): "string"}
    found = ordered.mapInArrow(_finish_range(root), ", ".join(f"{f.name} {types[f.type]}" for f in _FOUND)).checkpoint()

    parts = found.where("skeleton is not null and ends is null").groupBy("skeleton")
    parts = parts.agg(
        F.min("conv_id").alias("first"), *(F.sum(c).alias(n) for c, n in zip(NODE_COLUMNS[3:7], ("convs", "children", "leaves", "saved")))
    )
    ends = found.where("ends is not null").select("skeleton", "conv_id", "ends")
    ends = ends.repartition("skeleton").sortWithinPartitions("skeleton", "conv_id")
    digests = {r["skeleton"]: r["digest"] for r in ends.mapInArrow(_joined_digests, "skeleton int, digest string").collect()}
    shared = _complete_skeleton(nodes, {r["skeleton"]: r.asDict() for r in parts.collect()}, digests)
    shared = spark.createDataFrame(shared, "number int, " + ", ".join(f"{c} {'string' if c == 'ends_sha256' else 'bigint'}" for c in NODE_COLUMNS))

    above = F.broadcast(shared.select("number", F.col("conv_id").alias("above")))
    own = found.where("skeleton is null").join(above, F.col("parent") == F.col("number"), "left")
    own = own.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return own.select(*NODE_COLUMNS).unionByName(shared.select(*NODE_COLUMNS))
