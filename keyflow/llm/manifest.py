"""Hash-tree manifest of a dataset: one digest vouches for all rows, and a short proof for each of them.

Rows of a group are put in order, and eight digests at a time are hashed into one until one is left, the group's
root. The roots of the groups, in order of their names, make the dataset's root in the same way.

A tree is stored as blocks of up to 4,096 neighbouring nodes with the four steps above them (see
:mod:`keyflow.llm.tree_layout`). The tops of the blocks are the nodes of the next layer of blocks. Layers are built
from the rows up. Proofs are read from the top down, so every block passes the way above it on to the blocks below.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm import tree_layout as tree
from keyflow.operators.ordering import number_by_range
from keyflow.session import materialize

_STEPS = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
_STEPS_SQL = "array<struct<left: string, right: string>>"
# The null group, then all others by the bytes of their names.
_NULL_GROUP, _NAMED_GROUP = "0", "1"


def row_digest(*columns: str | Column) -> Column:
    """Lower-case hex SHA-256 over each column as ``<bytes>:<value>``, or ``-`` where it is null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _layer(nodes: DataFrame, keep: list[str]) -> DataFrame:
    """Blocks over ``nodes`` (``grp, pos, size, digest``): ``grp, block, size, height, count, nodes, top`` and arrays of ``keep``."""
    block = F.floor(F.col("pos") / tree.LEAVES).alias("block")
    packed = F.sort_array(F.collect_list(F.struct("pos", "digest", *keep)))
    blocks = nodes.groupBy("grp", block).agg(F.max("size").alias("size"), packed.alias("row"))
    # Steps that a group of this size still needs, up to a block's height.
    height = reduce(lambda found, h: F.when(F.col("size") <= tree.FANOUT ** h, F.lit(h)).otherwise(found), range(tree.HEIGHT - 1, -1, -1), F.lit(tree.HEIGHT))
    blocks = blocks.select("grp", "block", "size", height.alias("height"), F.col("row.digest").alias("digests"), *[F.col(f"row.{c}").alias(c) for c in keep])
    types = {f.name: f.dataType.simpleString() for f in blocks.schema}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                digests = row.column("digests")[0].as_py()
                nodes = tree.build(digests, row.column("height")[0].as_py())
                made = [pa.array([len(digests)], pa.int32()), pa.array([nodes], pa.binary()), pa.array([nodes[:tree.DIGEST]], pa.binary())]
                yield pa.RecordBatch.from_arrays([*(row.column(c) for c in kept), *made], [*kept, "count", "nodes", "top"])

    kept = ["grp", "block", "size", "height", *keep]
    schema = ", ".join([f"{c} {types[c]}" for c in kept] + ["count int", "nodes binary", "top binary"])
    return materialize(blocks.mapInArrow(build, schema), "manifest-blocks")


def _tree(nodes: DataFrame, keep: list[str]) -> list[DataFrame]:
    """All layers of blocks over ``nodes``, the lowest first. In the last layer each remaining group has one block."""
    layers = [_layer(nodes, keep)]
    while layers[-1].where(F.col("size") > tree.LEAVES).limit(1).count():
        below = layers[-1].where(F.col("size") > tree.LEAVES)
        layers.append(_layer(below.select("grp", F.col("block").alias("pos"), F.ceil(F.col("size") / tree.LEAVES).alias("size"), F.col("top").alias("digest")), []))
    return layers


def _paths(blocks: DataFrame) -> DataFrame:
    """For each node below ``blocks`` (with their own way up as ``path``): ``grp, pos, path``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, block, height, count, nodes, above in zip(*(batch.column(c) for c in ("grp", "block", "height", "count", "nodes", "path"))):
                count, above = count.as_py(), above.as_py()
                ways = [[{"left": a, "right": b} for a, b in path] + above for path in tree.siblings(nodes.as_py(), count, height.as_py())]
                first = block.as_py() * tree.LEAVES
                yield pa.RecordBatch.from_arrays([pa.array([group.as_py()] * count, pa.string()), pa.array(range(first, first + count), pa.int64()),
                                                  pa.array(ways, _STEPS)], ["grp", "pos", "path"])

    return blocks.select("grp", "block", "height", "count", "nodes", "path").mapInArrow(read, f"grp string, pos long, path {_STEPS_SQL}")


def _with_paths(layers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest layer's blocks with their way to the dataset's root; ``tops`` has that of each group's root."""
    blocks = None
    for layer in reversed(layers):
        last = layer.where(F.col("size") <= tree.LEAVES).join(tops, "grp")
        if blocks is None:
            blocks = last
        else:
            above = _paths(blocks).withColumnRenamed("pos", "block")
            inner = layer.where(F.col("size") > tree.LEAVES).join(above, ["grp", "block"]).join(tops.select("grp", "subroot"), "grp")
            blocks = inner.unionByName(last)
    return blocks


def audit_rows(rows: DataFrame, group_col: str, key_col: str, digest_col: str, claim_col: str | None = None) -> DataFrame:
    """Build the manifest of ``rows`` and check a copy of each row against it.

    ``digest_col`` holds each row's digest as 64 hex digits (see :func:`row_digest`), ``claim_col`` that of the copy;
    where it is null or not given, the row's own. Rows of a group are ordered by ``key_col``.

    Returns ``key_col, leaf, subroot, root, proof_sha256, folded_root, verified``: the row's digest, the roots of its
    group and of the dataset, the digest of the row's siblings on the way up, and the root that follows from the copy
    and those siblings. ``verified`` tells whether it is the dataset's root.

    Rows with equal keys are ordered by their digests, null keys come first, and null groups count as one group before
    all others. Repeated rows are rows of their own. An empty table gives no rows. Other columns are not read.
    """
    group = F.when(F.col(group_col).isNull(), F.lit(_NULL_GROUP)).otherwise(F.concat(F.lit(_NAMED_GROUP), F.col(group_col).cast("string")))
    claim = F.unhex(claim_col) if claim_col else F.lit(None).cast("binary")
    leaves = materialize(rows.select(group.alias("grp"), F.col(key_col).alias("key"), F.unhex(digest_col).alias("digest"), claim.alias("claim"),
                                     F.monotonically_increasing_id().alias("copy")), "manifest-leaves")
    layers = _tree(number_by_range(leaves, ["grp"], ["key", "digest", "copy"]), ["key", "claim"])
    ended = [layer.where(F.col("size") <= tree.LEAVES).select("grp", F.col("top").alias("digest")) for layer in layers]
    subroots = reduce(DataFrame.union, ended)
    names = number_by_range(subroots.select(F.lit("").alias("grp"), F.col("grp").alias("name"), "digest"), ["grp"], ["name"])
    top_layers = _tree(names, ["name"])
    top = top_layers[-1].select(F.lower(F.hex("top")).alias("root")).first()
    none = F.array().cast(_STEPS_SQL)
    top_blocks = _with_paths(top_layers, top_layers[-1].select("grp", F.lit("").alias("subroot"), none.alias("path")))
    ways = _paths(top_blocks).join(names.select("pos", F.col("name"), F.lower(F.hex("digest")).alias("subroot")), "pos")
    blocks = _with_paths(layers, ways.select(F.col("name").alias("grp"), "subroot", "path"))
    root = top.root if top else ""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                height, count, nodes, above, subroot, claims = (batch.column(c)[i].as_py() for c in ("height", "count", "nodes", "path", "subroot", "claim"))
                above = [(s["left"], s["right"]) for s in above]
                found = []
                for leaf, claimed, path in zip(tree.leaf_digests(nodes, count, height), claims, tree.siblings(nodes, count, height)):
                    path = path + above
                    folded = tree.fold((claimed or leaf).hex(), path)
                    found.append((leaf.hex(), subroot, root, tree.parent(*(a + b for a, b in path)), folded, folded == root))
                yield pa.RecordBatch.from_arrays([batch.column("key")[i].values, *map(pa.array, zip(*found))],
                                                 ["key", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    kind = leaves.schema["key"].dataType.simpleString()
    checked = blocks.select("height", "count", "nodes", "path", "subroot", "key", "claim").mapInArrow(
        check, f"key {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
    return checked.withColumnRenamed("key", key_col)
