"""The prefix trie of conversations: which of them begin alike, and what that saves.

A conversation is a path of turns.  The trie is built like a burst trie.  Containers
hold the conversations below one head; a container with too many turns bursts, which
makes its first turn a head and deals its conversations to containers by their next
turn.  How far that goes follows from counting the turns below every prefix once.
What is left in each container is sorted and swept into nodes, with only the open
path in memory.  Heads then add up what their containers and the heads below them
hold.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.session import materialize

#: Turns below a prefix from which on its container bursts.
CONTAINER_TURNS = 20_000
#: Bytes per turn of a path: 12 of a digest of role and text, then 4 with the text's length.
WIDTH = 16
#: SHA-256 of nothing: no conversation ends at a node.
NO_ENDS = hashlib.sha256().hexdigest()

_NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
_COLUMNS = [c.split()[0] for c in _NODE.split(", ")]
_PREFIX = "conv_id bigint, depth bigint, prefix binary, below bigint"
_ROWS = 20_000


def conversation_paths(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``path``: each conversation's turns, ``WIDTH`` bytes each, in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)), 1, 24)
    step = F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), step.alias("step"))))
    return (turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("bigint").alias("conv_id"))
            .agg(F.unhex(F.array_join(ordered["step"], "")).alias("path")))


def _prefixes(path: bytes) -> Iterator[bytes]:
    """Keys of all prefixes of a path, the empty one first."""
    digest = hashlib.blake2b(digest_size=16)
    yield digest.digest()
    for at in range(0, len(path), WIDTH):
        digest.update(path[at:at + WIDTH])
        yield digest.copy().digest()


def _spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per prefix of each path: id, depth, key, and turns from there to the path's end."""
    names = ["conv_id", "depth", "prefix", "below"]
    for batch in batches:
        ids, depths, keys, below = [], [], [], []
        for conv, path in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            length = len(path) // WIDTH
            for depth, key in enumerate(_prefixes(path)):
                ids.append(conv), depths.append(depth), keys.append(key), below.append(length - depth)
                if len(ids) == _ROWS:
                    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(depths), pa.array(keys, pa.binary()), pa.array(below)], names)
                    ids, depths, keys, below = [], [], [], []
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(depths), pa.array(keys, pa.binary()), pa.array(below)], names)


def _shared(a: bytes, b: bytes) -> int:
    """Turns that two paths have in common at their start."""
    if a == b:
        return len(a) // WIDTH
    at, end = 0, min(len(a), len(b))
    while at < end and a[at:at + WIDTH] == b[at:at + WIDTH]:
        at += WIDTH
    return at // WIDTH


class _Node:
    """An open node of the sweep."""

    __slots__ = ("first", "members", "leaves", "saved", "children", "ends", "bytes")

    def __init__(self, step: bytes):
        self.first, self.members, self.leaves, self.saved = None, 0, 0, 0
        self.children: list[list] = []
        self.ends = None
        self.bytes = int.from_bytes(step[12:], "big")

    def row(self, depth: int) -> list:
        """The finished node; its parent's name is still open."""
        saved = self.saved + (self.members - 1) * self.bytes
        return [self.first, depth, None, self.members, len(self.children), self.leaves or 1, saved,
                self.ends.hexdigest() if self.ends else NO_ENDS]


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn sorted paths into nodes, one container after the other.

    Input: path, id, the depth of the container's first node, its head's key and id,
    and whether the container holds the conversations that end at its head.
    """
    done: list[list] = []
    stack: list[_Node] = []
    last, start, head = b"", 0, (None, None, False)

    def close(depth: int) -> None:
        """Finish all open nodes below ``depth``; a finished node names itself to its children."""
        while stack and start + len(stack) - 1 >= depth:
            node = stack.pop()
            row = node.row(start + len(stack))
            for child in node.children:
                child[2] = node.first
                done.append([*child, None, False])
            if stack:
                above = stack[-1]
                above.children.append(row)
                above.members += node.members
                above.leaves += row[5]
                above.saved += row[6]
                above.first = node.first if above.first is None else min(above.first, node.first)
            else:
                row[2] = head[1]
                done.append([*row, head[0], head[2]])

    def written() -> pa.RecordBatch:
        types = [pa.int64()] * 7 + [pa.string(), pa.binary(), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], [*_COLUMNS, "head", "own"])

    for batch in batches:
        for path, conv, first, *above in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            shared = _shared(last, path)
            if not stack or shared < first:
                close(0)
                start, head = first, above
                shared = first - 1
            else:
                close(shared + 1)
            for depth in range(shared + 1, len(path) // WIDTH + 1):
                stack.append(_Node(path[(depth - 1) * WIDTH:depth * WIDTH] if depth else b""))
            end = stack[-1]
            end.ends = end.ends or hashlib.sha256()
            end.ends.update(f",{conv}".encode() if end.members else str(conv).encode())
            end.members += 1
            end.first = conv if end.first is None else min(end.first, conv)
            last = path
            if len(done) >= _ROWS:
                yield written()
                done.clear()
    close(0)
    if done:
        yield written()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """One row per node: a distinct sequence of first turns that conversations share.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` names
    in ``conv_id`` those that count even if they have no turns.  The columns:

    - ``conv_id``, ``depth``: the smallest conversation that begins with the node's
      turns, and their number.  Together they name the node.
    - ``parent_conv_id``: the parent's ``conv_id``; null for the root.
    - ``n_convs``: conversations that begin so.  ``n_children``: child nodes.
    - ``n_leaves``: nodes without children in the subtree, the node included.
    - ``saved_tokens``: bytes of text that sharing saves in the subtree.
    - ``ends_sha256``: SHA-256 of the ids of the conversations that end here,
      ascending and joined by commas.

    Turns go by number, null first; those with one number by role, then in a fixed order.  A null role
    or text is an empty one.  Repeated rows are turns of their own.  Rows without a
    ``conv_id`` belong to no conversation.  Without conversations there are no nodes.
    """
    paths = conversation_paths(turns)
    if conversations is not None:
        everyone = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
        paths = everyone.join(paths, "conv_id", "left").withColumn("path", F.coalesce("path", F.lit(b"")))
    paths = materialize(paths, "paths")
    prefixes = paths.mapInArrow(_spell, _PREFIX)
    heads = materialize(prefixes.groupBy("prefix", "depth").agg(F.min("conv_id").alias("head_conv"), F.count("*").alias("members"), F.sum("below").alias("turns"))
                        .where(F.col("turns") > container_turns).select(F.col("prefix").alias("head"), "depth", "head_conv", "members"), "heads")

    # Each conversation belongs below its deepest head; those that end at a head share a container.
    deepest = (prefixes.select("conv_id", "prefix").join(heads, F.col("prefix") == F.col("head")).groupBy("conv_id")
               .agg(F.max_by(F.struct("head", "head_conv", "depth"), "depth").alias("at")))
    after = F.col("at.depth") * WIDTH + 1
    held = (paths.join(deepest, "conv_id", "left").withColumn("next", F.substring("path", after.cast("int"), F.lit(WIDTH)))
            .withColumn("own", F.coalesce(F.octet_length("next") == 0, F.lit(False)))
            .withColumn("start", F.coalesce(F.col("at.depth") + F.when(F.col("own"), 0).otherwise(1), F.lit(0)))
            .repartition("at.head", "next").sortWithinPartitions("path", "conv_id")
            .select("path", "conv_id", "start", "at.head", "at.head_conv", "own"))
    swept = materialize(held.mapInArrow(_sweep, f"{_NODE}, head binary, own boolean"), "nodes")
    nodes = swept.where("not own").select(_COLUMNS)
    return nodes.unionByName(_finished_heads(heads, paths, swept.where("head is not null")))


def _finished_heads(heads: DataFrame, paths: DataFrame, tops: DataFrame) -> DataFrame:
    """The heads' nodes, from the top nodes of their containers and the heads below them."""
    below = tops.groupBy("head").agg(
        F.count_if(~F.col("own")).alias("tops"), F.sum(F.when(~F.col("own"), F.col("n_leaves"))).alias("leaves"),
        F.sum(F.when(~F.col("own"), F.col("saved_tokens"))).alias("saved"), F.max(F.when(F.col("own"), F.col("ends_sha256"))).alias("ends"))
    path = F.substring("path", F.lit(1), (F.col("depth") * WIDTH).cast("int"))
    last = F.conv(F.hex(F.substring(path, F.lit(-4), F.lit(4))), 16, 10).cast("bigint")
    known = materialize(
        heads.join(below, "head", "left").join(paths, F.col("head_conv") == F.col("conv_id"))
        .select("head", "depth", "head_conv", "members", path.alias("path"), "ends", F.coalesce("tops", F.lit(0)).alias("tops"),
                F.coalesce("leaves", F.lit(0)).alias("leaves"),
                (F.coalesce("saved", F.lit(0)) + F.when(F.col("depth") > 0, (F.col("members") - 1) * last).otherwise(0)).alias("saved")), "heads")
    # Every head, with itself and all heads above it: those are its prefixes.
    lineage = materialize(known.select("head_conv", "path").mapInArrow(_spell, _PREFIX)
                          .select(F.col("conv_id").alias("head_conv"), (F.col("depth") + F.col("below")).alias("depth"), F.col("prefix").alias("above"), "below")
                          .join(known.select("head_conv", "depth", "leaves", "saved"), ["head_conv", "depth"]), "lineage")
    totals = lineage.groupBy(F.col("above").alias("head")).agg(
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"), F.count_if(F.col("below") == 1).alias("inner"))
    parents = (lineage.where("below = 1").select("head_conv", "depth", F.col("above").alias("head"))
               .join(heads.select("head", F.col("head_conv").alias("parent_conv_id")), "head").drop("head"))
    return (known.drop("saved", "leaves").join(totals, "head").join(parents, ["head_conv", "depth"], "left")
            .select(F.col("head_conv").alias("conv_id"), "depth", "parent_conv_id", F.col("members").alias("n_convs"),
                    (F.col("tops") + F.col("inner")).alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256")))
