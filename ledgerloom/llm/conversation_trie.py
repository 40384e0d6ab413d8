"""Merge conversations with a common beginning into a tree, with totals for every branch.

Conversations that begin with the same turns share the work of reading them.
Each distinct beginning is a node.  What it is worth depends on everything below
it, so totals must travel from the last turns to the first:

* Conversations are sorted by their turns and cut into ranges, the shards.  A node
  is a run of neighbours, so most nodes lie in one shard with all that is below
  them, also where a third of all conversations begin alike.
* In each shard, nodes are sorted by level, the deepest first.  Each one sends its
  totals forward to the time when its parent comes up, through a queue that goes to
  disk when it is long.  Nodes of a level have their parents in order, so the
  priority queue of this method never needs to sort: first in, first out.
* Only the beginnings of a shard's first and last conversation can reach into other
  shards.  These few are added up over all shards and go through the same steps.

Turns are compared by 128-bit hashes of role and text, and by the size of the text.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields
from operator import attrgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import broadcast_if_small
from ledgerloom.sources.storage import scratch_table

_TURN = 20  # bytes of a turn in a path: 16 of a hash, 4 with the size of its text
_IDS = 10_000  # ids that may be in one list
_BLOCK = 50_000  # messages of a queue that are written and read together
_NO_ENDS = hashlib.sha256().hexdigest()


@dataclass(slots=True)
class Node:
    """A distinct beginning of conversations, with totals over what is below it as far as they have come in."""

    place: int  # rises with the order of the paths
    parent_place: int | None
    depth: int
    size: int  # bytes of the last text
    edge: bytes | None  # hash of the path, if the node may reach into other shards
    parent_edge: bytes | None
    conv_id: int | None = None
    parent_conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_bytes: int = 0
    ends_sha256: str | None = None


_SCHEMA = pa.schema([(f.name, pa.binary() if "edge" in f.name else pa.string() if f.name == "ends_sha256" else pa.int64()) for f in fields(Node)])
_COLUMNS = ", ".join(f"{f.name} {'bigint' if f.type == pa.int64() else f.type}" for f in _SCHEMA)


def gather_turns(turns: DataFrame) -> DataFrame:
    """One row per conv_id of ``turns`` (conv_id, turn, role, text): conv_id and ``turns``, an array of (role, text).

    Turns are in order of ``turn``, null first, then of role and text.
    """
    entry = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", "role", "text")
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(entry)).alias("turns"))
    return gathered.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _paths(conversations: DataFrame) -> DataFrame:
    """conv_id and path: the turns of a conversation as one binary value that compares as they do."""

    def turn(t):
        role, text = F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit(""))
        return F.concat(F.md5(F.concat(F.length(role), F.lit(":"), role, text)), F.lpad(F.hex(F.octet_length(text)), 8, "0"))

    path = F.unhex(F.array_join(F.transform("turns", turn), ""))
    return conversations.filter("conv_id is not null").select(F.col("conv_id").cast("bigint"), F.coalesce(path, F.unhex(F.lit(""))).alias("path"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _node_batches(nodes: Iterable[Node]) -> Iterator[pa.RecordBatch]:
    values, held = attrgetter(*_SCHEMA.names), []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), _SCHEMA, strict=True)], schema=_SCHEMA)

    for node in nodes:
        held.append(values(node))
        if len(held) == 10_000:
            yield batch()
            held = []
    if held:
        yield batch()


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of a shard, from its paths in order; each path may have several rows with lists of ids in order."""

    def nodes() -> Iterator[Node]:
        place = TaskContext.get().partitionId() << 40
        path, first, opened, ends = None, True, [], None
        for new, conv_id, n, ids in _rows(batches):
            if new != path:
                if path is not None:
                    opened[-1].ends_sha256, first = ends.hexdigest(), False
                same, most = 0, min(len(path or b""), len(new))
                while same < most and path[same : same + _TURN] == new[same : same + _TURN]:
                    same += _TURN
                while len(opened) > same // _TURN + 1:
                    yield opened.pop()
                for depth in range(len(opened), len(new) // _TURN + 1):
                    end = depth * _TURN
                    above = opened[-1] if opened else Node(0, None, 0, 0, None, None)
                    edge = hashlib.md5(new[:end]).digest() if first else None
                    opened.append(Node(place, above.place if depth else None, depth, int.from_bytes(new[max(end - 4, 0) : end], "big"), edge, above.edge))
                    place += 1
                path, ends = new, hashlib.sha256()
            top = opened[-1]
            ends.update(("," if top.n_convs else "").encode() + ids.encode())
            top.n_convs += n
            top.conv_id = conv_id if top.conv_id is None else min(top.conv_id, conv_id)
        if path is not None:
            opened[-1].ends_sha256 = ends.hexdigest()
        for node in opened:  # the next shard may go on below these
            node.edge = node.edge or hashlib.md5(path[: node.depth * _TURN]).digest()
            node.parent_edge = hashlib.md5(path[: (node.depth - 1) * _TURN]).digest() if node.depth else None
            yield node

    return _node_batches(nodes())


class MessageQueue:
    """First in, first out; blocks between the two ends wait in temporary files."""

    def __init__(self):
        self.front, self.files, self.back = deque(), deque(), []

    def send(self, node: Node) -> None:
        self.back.append(node)
        if len(self.back) == _BLOCK:
            file = tempfile.TemporaryFile()
            pickle.dump(self.back, file)
            self.files.append(file)
            self.back = []

    def next(self) -> Node | None:
        """The oldest message, which stays in the queue."""
        if not self.front and self.files:
            with self.files.popleft() as file:
                file.seek(0)
                self.front.extend(pickle.load(file))
        if not self.front:
            self.front, self.back = deque(self.back), []
        return self.front[0] if self.front else None

    def take(self) -> Node:
        return self.front.popleft()


def _with_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the totals of all nodes below to each node; nodes come in by falling depth, then by place.

    A node comes out once its parent is reached, as only then the parent's
    conv_id is known.  If the parent has an edge, the node gets that instead.
    A node with an edge comes out at once, with what its shard knows of it.
    """

    def nodes() -> Iterator[Node]:
        queue, below = MessageQueue(), MessageQueue()
        for node in (Node(*row) for row in _rows(batches)):
            while (child := queue.next()) and child.parent_place == node.place:
                below.send(queue.take())
                node.n_convs += child.n_convs
                node.n_children += 1
                node.n_leaves += child.n_leaves
                node.saved_bytes += child.saved_bytes
                node.conv_id = child.conv_id if node.conv_id is None else min(node.conv_id, child.conv_id)
            while child := below.next():
                child.parent_edge, child.parent_conv_id = node.edge, None if node.edge else node.conv_id
                yield below.take()
            if node.edge:
                yield node
            else:
                node.n_leaves = node.n_leaves or 1
                node.saved_bytes += (node.n_convs - 1) * node.size
                queue.send(node)
        while queue.next():
            yield queue.take()

    return _node_batches(nodes())


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of ``conversations`` (conv_id, turns), from the empty one, depth 0, on.

    ``turns`` is an array of (role, text), as ``gather_turns`` makes it.  A
    beginning of d turns has depth d.  Columns, all long but the last:

    * conv_id, n_convs: smallest id and number of the conversations that begin so
    * depth, parent_conv_id: the parent's conv_id identifies it together with depth - 1; null for the root
    * n_children, n_leaves: longer beginnings by one turn, and complete conversations that none goes beyond
    * saved_bytes: text that need not be read again, from this node's last turn on, if each node is read once
    * ends_sha256: SHA-256 of the ids of the conversations that end here, ascending, with commas between

    A null role or text is empty, and so is a null array: such conversations end
    at the root.  Rows without a conv_id are left out, and rows that repeat both id
    and turns count once.  Without rows the result is empty.  The hashes of one
    conversation's turns, 20 bytes each, are held as one value.  Other columns are
    ignored.
    """
    # Ids of equal conversations are joined in parts, so a group of any size is sorted in small pieces.
    lists = _paths(conversations).groupBy("path", F.expr(f"conv_id div {_IDS}").alias("part")).agg(F.sort_array(F.collect_set("conv_id")).alias("ids"))
    joined = F.array_join(F.col("ids").cast("array<string>"), ",")
    lists = lists.select("path", "part", F.get("ids", F.lit(0)).alias("conv_id"), F.size("ids").alias("n"), joined.alias("ids"))
    ordered = lists.repartitionByRange("path").sortWithinPartitions("path", "part").drop("part")
    nodes = ordered.mapInArrow(_shard_nodes, _COLUMNS).sortWithinPartitions(F.desc("depth"), "place")
    nodes = scratch_table(nodes.mapInArrow(_with_totals, _COLUMNS), "branches")

    # At most two nodes per shard and level have an edge.
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    same = [F.max(c).alias(c) for c in ("parent_edge", "depth", "size", "ends_sha256")]
    edges = nodes.filter("edge is not null").groupBy("edge").agg(F.min("place").alias("place"), F.min("conv_id").alias("conv_id"), *same, *sums)
    edges = scratch_table(edges, "edges")
    parents = edges.select(F.col("edge").alias("parent_edge"), F.col("place").alias("parent_place"))
    whole = edges.join(parents, "parent_edge", "left").withColumns({"edge": F.lit(None).cast("binary"), "parent_conv_id": F.lit(None).cast("bigint")})
    whole = whole.select(_SCHEMA.names).repartition(1).sortWithinPartitions(F.desc("depth"), "place").mapInArrow(_with_totals, _COLUMNS)
    whole = scratch_table(whole, "edges")

    found = whole.join(edges.select("place", "edge"), "place").select(F.col("conv_id").alias("above"), edges["edge"].alias("parent_edge"))
    inner = nodes.filter("edge is null").join(broadcast_if_small(found), "parent_edge", "left")
    inner = inner.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    ends = F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256")
    return inner.select(*columns, ends).union(whole.select(*columns, ends))
