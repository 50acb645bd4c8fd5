"""A prefix trie of conversations: which openings they share, and what storing
or computing each shared opening only once would save.

Equal conversations are reduced to one path first, so a conversation that many
clients repeat is one row from there on.  The paths are sorted into shards of a
bounded number of turns.  Each shard numbers its turns in a dictionary and
builds a ternary search tree over them, balanced by inserting the median path
first.  Only nodes on a shard's first and last path can go on in another shard;
they are merged afterwards, everything else is final.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from versionline.sources.sinks import materialize

TURNS_PER_SHARD = 50_000
#: The node above all first turns.
ROOT = bytes(16)
_ENDS_OF_NONE = hashlib.sha256(b"").hexdigest()
_SHARD_NODES = (
    "edge boolean, chain long, node binary, parent binary, depth long, size long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_bytes long"
)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's path through the trie: conv_id, `digests` and `sizes`
    of its turns in order, and `node`, where the path ends.

    `turns` has conv_id, turn, role and text.  Turns are ordered by `turn`, NULL
    first, and where that is equal by a hash of their role and text; a NULL role
    or text is empty.  Repeated rows are turns of their own.  `conversations`
    (conv_id) adds conversations without turns.  Rows with a NULL conv_id take
    no part.  The encoded turns of one conversation, 28 bytes each, must fit
    into a task.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    coded = turns.select(F.col("conv_id").cast("long"), F.struct(F.col("turn"), digest.alias("digest"), F.octet_length(text).alias("size")).alias("coded"))
    if conversations is not None:
        coded = coded.unionByName(conversations.select(F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    listed = coded.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("coded")).alias("coded"))
    onwards = lambda node, digest: F.unhex(F.md5(F.concat(node, digest)))
    return listed.select("conv_id", F.col("coded.digest").alias("digests"), F.col("coded.size").alias("sizes")).withColumn(
        "node", F.aggregate("digests", F.lit(ROOT), onwards)
    )


class _SearchTree:
    """A ternary search tree over paths of turn numbers.  Entry i of each list
    belongs to node i; a node comes after its parent."""

    def __init__(self) -> None:
        self.turn, self.parent = [-1], [-1]
        self.lower, self.equal, self.higher = [-1], [-1], [-1]

    def insert(self, path: list[int]) -> int:
        """Add a path and return its last node."""
        node = 0
        for turn in path:
            links, at = self.equal, node
            while (found := links[at]) >= 0 and self.turn[found] != turn:
                links, at = (self.lower if turn < self.turn[found] else self.higher), found
            if found < 0:
                found = links[at] = len(self.turn)
                self.turn.append(turn)
                self.parent.append(node)
                for links in (self.lower, self.equal, self.higher):
                    links.append(-1)
            node = found
        return node

    def above(self, node: int) -> Iterator[int]:
        """A node and all nodes over it, up to the root."""
        while node >= 0:
            yield node
            node = self.parent[node]


def _median_first(count: int) -> Iterator[int]:
    """0 to count - 1, the middle of each range before its halves."""
    ranges = deque([(0, count)])
    while ranges:
        low, high = ranges.popleft()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def _shard_nodes(paths: list[dict], shard: int) -> Iterator[dict]:
    """All nodes of a shard's distinct paths.  Nodes of its first and last path
    are marked `edge`: they hold what this shard adds to them, without what edge
    nodes themselves count, and appear once per path that they lie on."""
    paths.sort(key=lambda path: path["digests"])
    known = sorted({digest for path in paths for digest in path["digests"]})
    number = {digest: at for at, digest in enumerate(known)}
    size_of = {digest: size for path in paths for digest, size in zip(path["digests"], path["sizes"], strict=True)}
    tree, ends = _SearchTree(), {}
    for at in _median_first(len(paths)):
        ends[tree.insert([number[digest] for digest in paths[at]["digests"]])] = at

    count = len(tree.turn)
    chains = {}
    for side, at in enumerate((0, len(paths) - 1)):
        last = next(node for node, path in ends.items() if path == at)
        for node in tree.above(last):
            chains.setdefault(node, []).append(2 * shard + side)

    names, depth, size = [ROOT] * count, [0] * count, [0] * count
    for node in range(1, count):
        digest, over = known[tree.turn[node]], tree.parent[node]
        names[node], depth[node], size[node] = hashlib.md5(names[over] + digest).digest(), depth[over] + 1, size_of[digest]

    convs, children, leaves, saved = ([0] * count for _ in range(4))
    smallest: list[int | None] = [None] * count
    for node in range(count - 1, -1, -1):
        if node in ends:
            path = paths[ends[node]]
            convs[node] += path["n_convs"]
            smallest[node] = path["conv_id"] if smallest[node] is None else min(smallest[node], path["conv_id"])
        if node not in chains:
            leaves[node] += not children[node]
            saved[node] += (convs[node] - 1) * size[node]
        if (over := tree.parent[node]) >= 0:
            convs[over] += convs[node]
            children[over] += node not in chains
            leaves[over] += leaves[node]
            saved[over] += saved[node]
            smallest[over] = smallest[node] if smallest[over] is None else min(smallest[over], smallest[node])

    for node in range(count):
        over = tree.parent[node]
        row = {"edge": node in chains, "node": names[node], "parent": names[over] if over >= 0 else None, "depth": depth[node], "size": size[node]}
        row |= {"conv_id": smallest[node], "parent_conv_id": smallest[over] if over >= 0 and over not in chains else None}
        sums = {"n_convs": convs[node], "n_children": children[node], "n_leaves": leaves[node], "saved_bytes": saved[node]}
        for nth, chain in enumerate(chains.get(node, [None])):
            yield row | {"chain": chain} | (dict.fromkeys(sums, 0) if nth else sums)


def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("edge", pa.bool_()), ("chain", pa.int64()), ("node", pa.binary()), ("parent", pa.binary())]
        + [(name, pa.int64()) for name in ("depth", "size", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes")]
    )
    paths = [row for batch in batches for row in batch.to_pylist()]
    rows = []
    for row in _shard_nodes(paths, TaskContext.get().partitionId()) if paths else ():
        rows.append(row)
        if len(rows) == 10_000:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows = []
    yield pa.RecordBatch.from_pylist(rows, schema)


def _merged_edges(edges: DataFrame) -> DataFrame:
    """Edge nodes with their sums over all shards.

    What an edge node itself counts (a leaf, its own saving) is only known once
    its shards are added up.  It then counts for the nodes over it, which all
    lie on each path that it lies on: one of them passes it upwards.
    """
    sums = {name: F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_bytes")}
    fixed = [F.min(name).alias(name) for name in ("parent", "depth", "size", "conv_id")]
    nodes = edges.groupBy("node").agg(*fixed, *sums.values(), F.min("chain").alias("owner"))
    below = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_edges"))
    nodes = nodes.join(below, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("n_edges", F.lit(0)))
    nodes = materialize(nodes.drop("n_edges"))
    owned = F.col("owner") == F.col("chain")
    upwards = Window.partitionBy("chain").orderBy(F.desc("depth"))
    passed = (
        edges.select("node", "chain")
        .join(nodes.select("node", "depth", "owner", "n_children", ((F.col("n_convs") - 1) * F.col("size")).alias("own")), "node")
        .select(
            "node",
            F.sum(F.when(owned & (F.col("n_children") == 0), 1).otherwise(0)).over(upwards).alias("leaves"),
            F.sum(F.when(owned, F.col("own")).otherwise(0)).over(upwards).alias("saved"),
        )
        .groupBy("node")
        .agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    )
    return nodes.join(passed, "node").withColumns({"n_leaves": F.col("n_leaves") + F.col("leaves"), "saved_bytes": F.col("saved_bytes") + F.col("saved")})


def prefix_trie(paths: DataFrame, turns_per_shard: int = TURNS_PER_SHARD) -> DataFrame:
    """One row per distinct opening of the conversations in `paths` (see
    `conversation_paths`), from the empty one on:

    node and parent (binary names), depth, conv_id (smallest conversation that
    starts so) and parent_conv_id, n_convs (conversations that start so),
    n_children, n_leaves (openings under it, or itself, that nothing continues)
    and saved_bytes: the text under and in it that need not be repeated, when
    each node's last text is kept once instead of once per conversation.

    Without conversations there is no row, not even for the empty opening.
    """
    distinct = paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.any_value("digests").alias("digests"), F.any_value("sizes").alias("sizes")
    )
    distinct = materialize(distinct)
    turns = distinct.agg(F.sum(F.size("digests") + 1)).first()[0] or 0
    shards = distinct.drop("node").repartitionByRange(max(1, -(-turns // turns_per_shard)), "digests")
    nodes = materialize(shards.mapInArrow(_build_shards, _SHARD_NODES))
    edges = materialize(_merged_edges(nodes.where("edge")))
    inner = nodes.where("NOT edge")
    columns = ["node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    over = edges.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    settled = inner.where("parent_conv_id IS NOT NULL").select(columns)
    under_edges = inner.where("parent_conv_id IS NULL").drop("parent_conv_id").join(over, "parent").select(columns)
    return settled.unionByName(under_edges).unionByName(edges.join(over, "parent", "left").select(columns))


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces of text, which follow one another."""
    node, state = None, None
    for batch in batches:
        done = []
        for name, piece in zip(batch["node"].to_pylist(), batch["piece"].to_pylist(), strict=True):
            if name == node:
                state.update(b"," + piece.encode())
            else:
                if state:
                    done.append({"node": node, "ends_sha256": state.hexdigest()})
                node, state = name, hashlib.sha256(piece.encode())
        if done:
            yield pa.RecordBatch.from_pylist(done)
    if state:
        yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": state.hexdigest()}])


def with_end_digests(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """`nodes` with ends_sha256: the SHA-256 of the ids of the conversations that
    end there, ascending and joined by commas.  A node where very many end is
    hashed as a stream of pieces, each of at most 1,024 ids."""
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = paths.groupBy("node", F.shiftright("conv_id", 10).alias("part")).agg(ids.alias("piece"))
    ordered = pieces.repartition("node").sortWithinPartitions("node", "part").select("node", "piece")
    digests = ordered.mapInArrow(_digest_lists, "node binary, ends_sha256 string")
    return nodes.join(digests, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_ENDS_OF_NONE)))


def trie_report(turns: DataFrame, conversations: DataFrame | None = None, turns_per_shard: int = TURNS_PER_SHARD) -> DataFrame:
    """The trie's nodes by their smallest conversation and depth, with a digest
    of the conversations that end at each."""
    paths = materialize(conversation_paths(turns, conversations))
    nodes = with_end_digests(prefix_trie(paths, turns_per_shard), paths)
    counts = ["n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens")]
    return nodes.select("conv_id", "depth", "parent_conv_id", *counts, "ends_sha256")
