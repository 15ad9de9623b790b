"""A manifest of digests that proves which rows a data set holds, and finds the ones that changed."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.totals import running_total
from tablecraft.sources.tables import materialize

FANOUT = 8
BLOCK_LEVELS = 3  # levels of the tree that one task builds at a time
BLOCK = FANOUT**BLOCK_LEVELS
WAY = "array<struct<left: string, right: string>>"


class Node(NamedTuple):
    """A node of a tree that is never changed; versions of the tree share their nodes."""

    digest: str
    children: tuple[Node, ...] = ()


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def parent(children: Sequence[Node]) -> Node:
    return Node(digest("".join(c.digest for c in children)), tuple(children))


def height(leaves: int) -> int:
    """The levels above ``leaves`` nodes until one is left."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FANOUT), levels + 1
    return levels


def grow(leaves: Sequence[str], levels: int) -> Node:
    """The tree of ``levels`` levels over leaf digests."""
    nodes = [Node(leaf) for leaf in leaves]
    for _ in range(levels):
        nodes = [parent(nodes[at : at + FANOUT]) for at in range(0, len(nodes), FANOUT)]
    return nodes[0]


def with_leaf(tree: Node, place: int, levels: int, leaf: str) -> Node:
    """The version of ``tree`` that has another leaf at ``place``.

    Only the nodes above the leaf are new, all others are those of ``tree``.
    """
    if not levels:
        return Node(leaf)
    at, rest = divmod(place, FANOUT ** (levels - 1))
    changed = with_leaf(tree.children[at], rest, levels - 1, leaf)
    return parent((*tree.children[:at], changed, *tree.children[at + 1 :]))


def way_up(tree: Node, place: int, levels: int) -> list[dict[str, str]]:
    """The digests to the left and right of a leaf and of each node above it, from the leaf on."""
    found = []
    for level in range(levels - 1, -1, -1):
        at, place = divmod(place, FANOUT**level)
        digests = [c.digest for c in tree.children]
        found.append({"left": "".join(digests[:at]), "right": "".join(digests[at + 1 :])})
        tree = tree.children[at]
    return found[::-1]


def fold(node: str, way: Sequence[dict[str, str]]) -> str:
    """The root that a node's digest and the digests beside its way up lead to."""
    for beside in way:
        node = digest(beside["left"] + node + beside["right"])
    return node


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of a row's values, each as its number of bytes, a colon and itself, or ``-`` if missing."""
    text = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.sha2(F.concat(*parts), 256)


def _blocks(nodes: DataFrame) -> DataFrame:
    """Aligned blocks of the nodes (tree, place, digest, ...), each with the levels that stand on it.

    Blocks hold ``BLOCK`` nodes at most. Only a tree of a single block can end inside it.
    """
    members = F.array_sort(F.collect_list(F.struct("place", *[c for c in nodes.columns if c not in ("tree", "place")])))
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(members.alias("members"))
    blocks = materialize(blocks, "merkle-blocks")
    last = blocks.groupBy(F.col("tree").alias("t")).agg(F.max("block").alias("last"))
    return blocks.join(last, F.col("tree").eqNullSafe(F.col("t"))).drop("t")


def _trees(batch: pa.RecordBatch, column: str) -> Iterator[tuple[dict, Node, int]]:
    """Each block of a batch with the tree over its members and the tree's levels."""
    for row in range(batch.num_rows):
        block = batch.slice(row, 1).to_pylist()[0]
        leaves = [m[column].hex() if isinstance(m[column], bytes) else m[column] for m in block["members"]]
        levels = BLOCK_LEVELS if block["last"] else height(len(leaves))
        yield block, grow(leaves, levels), levels


def _roots(blocks: DataFrame, column: str) -> DataFrame:
    """The root of each block, which is a node of the levels above: (tree, place, digest)."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(b["tree"], b["block"], tree.digest) for b, tree, _ in _trees(batch, column)]
            if found:
                types = (pa.string(), pa.int64(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], ["tree", "place", "digest"])

    return materialize(blocks.mapInArrow(build, "tree string, place long, digest string"), "merkle-roots")


def _ways(nodes: DataFrame) -> DataFrame:
    """For the nodes (tree, place, digest) of each tree: its ``root`` and the ``way`` up to it.

    A task handles a block of nodes; the blocks' roots are the nodes of the next call.
    """
    blocks = _blocks(nodes)
    roots = _roots(blocks, "digest")
    if roots.filter("place > 0").isEmpty():
        above = roots.select("tree", "place", F.col("digest").alias("root"), F.array().cast(WAY).alias("way"))
    else:
        above = _ways(roots)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, tree, levels in _trees(batch, "digest"):
                yield pa.RecordBatch.from_pylist(
                    [
                        {"tree": block["tree"], "place": m["place"], "root": block["root"],
                         "way": way_up(tree, at, levels) + block["way"]}
                        for at, m in enumerate(block["members"])
                    ],
                    pa.schema([("tree", pa.string()), ("place", pa.int64()), ("root", pa.string()), ("way", _WAY)]),
                )

    known = _beside(blocks, above)
    return materialize(known.mapInArrow(extend, f"tree string, place long, root string, way {WAY}"), "merkle-ways")


_WAY = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def _beside(blocks: DataFrame, ways: DataFrame) -> DataFrame:
    """Blocks with the root and the way of the node that each of them is one level up."""
    above = ways.select(F.col("tree").alias("t"), F.col("place").alias("p"), "root", "way")
    return blocks.join(above, F.col("tree").eqNullSafe(F.col("t")) & (F.col("block") == F.col("p"))).drop("t", "p")


def prove_rows(df: DataFrame, group: str, key: str, leaf: Column, found: Column | None = None) -> DataFrame:
    """Build a hash tree over all rows and check each row against it.

    ``leaf`` is a row's SHA-256 as hexadecimal text (see ``leaf_digest``), ``found`` the one that
    the row has now, if that may differ; missing means unchanged. The rows of each
    ``group`` (text) form a tree in ascending order of ``key``; its root is a leaf of the tree over
    all groups, ordered by name. A node is the SHA-256 of up to 8 digests below it. Returns per row:

    * ``key``, ``leaf``, ``subroot`` (the group's root) and ``root``;
    * ``proof``: for each level from the leaf to the root, the digests ``left`` and ``right`` of the node;
    * ``folded_root``: the root of the version of the tree that holds ``found`` in this place;
    * ``verified``: whether that is ``root``.

    Each row's version shares all nodes with the tree but those above the row. Tasks build and
    copy aligned blocks of 512 nodes; the levels above a block are built from the blocks' roots in the
    same way, and a version goes on there by what lies beside its way. So neither a group
    nor the number of groups has to fit in one task.

    A missing group is one of its own and comes first, as does a missing key. Rows that repeat
    a key are ordered by their digest. An empty table gives an empty result. Other columns
    of the input are not used, whatever their names.
    """
    rows = df.select(
        F.col(f"`{group}`").cast("string").alias("tree"), F.col(f"`{key}`").alias("key"),
        F.unhex(leaf).alias("leaf"), F.unhex(F.coalesce(found, leaf) if found is not None else leaf).alias("found"),
    )
    placed = running_total(rows, [F.col("tree")], [F.col("key"), F.col("leaf")], F.lit(1), "place")
    blocks = _blocks(placed)
    ways = _ways(_roots(blocks, "leaf"))
    subroots = ways.filter("place = 0").select("tree", F.col("root").alias("subroot"))
    subroots = materialize(running_total(subroots, [F.lit(0)], [F.col("tree")], F.lit(1), "place"), "merkle-subroots")
    above = _ways(subroots.select(F.lit("").alias("tree"), "place", F.col("subroot").alias("digest")))
    above = above.select(F.col("place").alias("p"), F.col("root").alias("top"), F.col("way").alias("way_on"))
    above = subroots.join(above, F.col("place") == F.col("p")).select(F.col("tree").alias("g"), "subroot", "top", "way_on")
    known = _beside(blocks, ways).join(above, F.col("tree").eqNullSafe(F.col("g"))).drop("g")
    kind = df.select(F.col(f"`{key}`").alias("key")).schema["key"].dataType.simpleString()

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.schema.field("members").type.value_type
            columns = pa.schema([
                ("key", members.field("key").type), ("leaf", pa.string()), ("subroot", pa.string()),
                ("root", pa.string()), ("proof", _WAY), ("folded_root", pa.string()),
            ])
            for block, tree, levels in _trees(batch, "leaf"):
                on, proved = block["way"] + block["way_on"], []
                for at, m in enumerate(block["members"]):
                    version = with_leaf(tree, at, levels, m["found"].hex())
                    proved.append({
                        "key": m["key"], "leaf": m["leaf"].hex(), "subroot": block["subroot"], "root": block["top"],
                        "proof": way_up(tree, at, levels) + on, "folded_root": fold(version.digest, on),
                    })
                yield pa.RecordBatch.from_pylist(proved, columns)

    proved = known.mapInArrow(prove, f"key {kind}, leaf string, subroot string, root string, proof {WAY}, folded_root string")
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))
