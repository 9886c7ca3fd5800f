"""Exact similarity join of vectors in cells around pivots.

A vector's home is the cell of its nearest pivot. It is also a guest in other cells that may hold a vector
within reach. By the triangle inequality that needs a pivot at most two reaches farther away than the
nearest one; the distance to the plane between both pivots narrows this down. Two vectors within reach are
each other's guests, so it is enough to send guests to cells of a lower number than their home's. Cells are
joined independently. There are few of them, and large blocks, so that a vector is sent to few tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.components import connected_components
from keyflow.session import materialize

MOST_PIVOTS = 16
LEAST_BLOCK, MOST_BLOCK = 1024, 65536  # vectors of either side that one task gets
PIECE_ROWS = 4096  # of the other side that are compared at a time
OWN, RESIDENT, GUEST = 0, 1, 2  # sides of a block: vectors at home, and whom they meet, at home there or not


def _layout(total: int) -> tuple[int, int]:
    """The number of pivots for ``total`` vectors and the most vectors in a block."""
    block = min(max(total // (MOST_PIVOTS // 2), LEAST_BLOCK), MOST_BLOCK)
    return min(MOST_PIVOTS, max(1, total // block * 2)), block


def _unit_vectors(raw: np.ndarray) -> np.ndarray:
    """``raw`` as unit vectors in double precision. No row may be zero."""
    out = raw.astype(np.float64)
    out /= np.abs(out).max(axis=1, keepdims=True)
    out /= np.linalg.norm(out, axis=1, keepdims=True)
    return out


def _usable(values: pd.Series, width: int, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Vectors padded with zeros, and which rows have a finite one that is not zero."""
    out = np.zeros((len(values), width), kind)
    for i, value in enumerate(values):
        if value is not None:
            out[i, :len(value)] = np.asarray(value, dtype=np.float64)
    return out, np.isfinite(out).all(axis=1) & (out != 0).any(axis=1)


def _cells(unit: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """The home of each vector, and a mask of all cells it must be sent to, home included."""
    near = unit @ pivots.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * (pivots @ pivots.T), 0))
    squares = 2 * (near[np.arange(len(unit)), home][:, None] - near)  # of the distances, home's taken off
    return home, (squares <= 2 * reach * apart[home] + 1e-9) & (np.arange(len(pivots)) <= home[:, None])


def _joined(mask: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Give all that ``mask`` links the least of their roots; returns the changes as edges from old to new roots."""
    rows, columns = np.flatnonzero(mask.any(axis=1)), np.flatnonzero(mask.any(axis=0))
    mask = mask[np.ix_(rows, columns)]
    ours, theirs = left[rows], right[columns]
    top, moved = np.iinfo(np.int64).max, True
    while moved:
        before = ours.copy(), theirs.copy()
        for i in range(0, len(rows), 256):
            part = mask[i:i + 256]
            ours[i:i + 256] = np.minimum(ours[i:i + 256], np.where(part, theirs, top).min(axis=1))
            theirs = np.minimum(theirs, np.where(part, ours[i:i + 256, None], top).min(axis=0))
        moved = (before[0] != ours).any() or (before[1] != theirs).any()
    edges = np.stack([np.concatenate([left[rows], right[columns]]), np.concatenate([ours, theirs])], axis=1)
    left[rows], right[columns] = ours, theirs
    return np.unique(edges[edges[:, 0] != edges[:, 1]], axis=0)


def _compare(pairs: pd.DataFrame, cosine: float, kind: str) -> pd.DataFrame:
    """Link counts of one block's vectors, and edges that join what the block links.

    Two vectors at home in the cell meet twice, once on each side, so of the other side only guests are counted.
    """
    ids, side = pairs["id"].to_numpy(), pairs["side"].to_numpy()
    unit = _unit_vectors(np.frombuffer(b"".join(pairs["vector"]), kind).reshape(len(pairs), -1))
    own, others = np.flatnonzero(side == OWN), np.flatnonzero(side != OWN)
    left, right = ids[own], ids[others]
    roots, counts, edges = (left.copy(), right.copy()), np.zeros(len(ids), np.int64), [np.empty((0, 2), np.int64)]
    for j in range(0, len(others), PIECE_ROWS):
        theirs = slice(j, j + PIECE_ROWS)
        columns = np.ascontiguousarray(unit[others[theirs]].T)
        for i in range(0, len(own), 512):
            ours = slice(i, i + 512)
            mask = unit[own[ours]] @ columns >= cosine
            hits = np.flatnonzero(mask.any(axis=1))
            mask[hits] &= left[ours][hits, None] != right[theirs]
            if mask[hits].any():
                counts[own[ours]] += mask.sum(axis=1)
                counts[others[theirs]] += mask.sum(axis=0)
                edges.append(_joined(mask, roots[0][ours], roots[1][theirs]))
    counts[side == RESIDENT] = 0
    linked, joins = np.flatnonzero(counts), np.concatenate(edges)
    return pd.DataFrame({"id": np.concatenate([ids[linked], joins[:, 0]]), "root": np.concatenate([ids[linked], joins[:, 1]]),
                         "links": np.concatenate([counts[linked], np.zeros(len(joins), np.int64)])})


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9) -> DataFrame:
    """Links between all vectors of a cosine similarity of ``cosine`` (0 to 1) or more, found exactly.

    Returns one row per vector: ``id_col``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the least id reachable over links, its own included) and ``kept`` (whether it is that
    id). Ids must be integers and unique. Null, empty and zero vectors and those with null or non-finite
    components link with nothing. Vectors of different lengths compare as if padded with zeros.

    Pivots are a fixed choice of at most ``MOST_PIVOTS`` vectors. Cells are cut into blocks on both sides, so
    a task holds ``2 * MOST_BLOCK`` vectors or so even where one cell has most of them. The fewer vectors
    there are in reach of several cells, the less is compared. Where vectors spread evenly in many dimensions,
    every exact method must compare nearly all of them; each is then sent to about ``MOST_PIVOTS`` tasks, until
    blocks have reached their full size.
    """
    element = vectors.schema[vector_col].dataType.elementType.typeName()
    kind = "f4" if element == "float" else "f8"
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    shape = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    total, width = shape[0], max(shape[1] or 0, 1)

    def usable(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, fine = _usable(batch["vector"], width, kind)
            yield pd.DataFrame({"id": batch["id"][fine], "vector": [v.tobytes() for v in found[fine]]})

    packed = materialize(rows.mapInPandas(usable, "id long, vector binary"), "vectors")
    wanted, block_rows = _layout(total)
    drawn = packed.orderBy(F.xxhash64("id"), "id").select("vector").limit(wanted).collect()
    alone = rows.select("id", F.lit(0).cast("long").alias("n_links"))
    if drawn:
        pivots = np.unique(_unit_vectors(np.array([np.frombuffer(r.vector, kind) for r in drawn])), axis=0)
        reach = float(np.sqrt(2 - 2 * cosine))

        def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    home, cells = _cells(_unit_vectors(np.frombuffer(b"".join(batch["vector"]), kind).reshape(len(batch), -1)), pivots, reach)
                    yield batch.assign(home=home, cells=[np.flatnonzero(c) for c in cells])

        dealt = materialize(packed.mapInPandas(deal, "id long, vector binary, home int, cells array<int>"), "cells")
        sizes = dealt.select("home", F.explode("cells").alias("cell")).groupBy("cell").agg(
            F.count("*").alias("members"), F.count_if(F.col("cell") == F.col("home")).alias("homes"))
        sizes = F.broadcast(sizes.select("cell", F.ceil(F.col("members") / block_rows).cast("int").alias("member_blocks"),
                                         F.ceil(F.col("homes") / block_rows).cast("int").alias("home_blocks")))  # a row for each pivot
        block = F.xxhash64("id")
        home_side = dealt.withColumn("cell", F.col("home")).join(sizes, "cell").select(
            "id", "vector", "cell", F.lit(OWN).alias("side"), F.pmod(block, "home_blocks").cast("int").alias("x"),
            F.explode(F.sequence(F.lit(0), F.col("member_blocks") - 1)).alias("y"))
        member_side = dealt.withColumn("cell", F.explode("cells")).join(sizes, "cell").where("home_blocks > 0").select(
            "id", "vector", "cell", F.when(F.col("cell") == F.col("home"), RESIDENT).otherwise(GUEST).alias("side"),
            F.explode(F.sequence(F.lit(0), F.col("home_blocks") - 1)).alias("x"), F.pmod(block, "member_blocks").cast("int").alias("y"))
        compared = materialize(home_side.union(member_side).groupBy("cell", "x", "y").applyInPandas(
            lambda pairs: _compare(pairs, cosine, kind), "id long, root long, links long"), "compared")
        groups = connected_components(compared.select(F.col("id").alias("a"), F.col("root").alias("b")))
        counts = compared.groupBy("id").agg(F.sum("links").alias("n_links"))
        alone = (rows.select("id").join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
                 .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    else:
        alone = alone.withColumn("component_id", F.col("id"))
    return alone.select(F.col("id").alias(id_col), "n_links", "component_id", (F.col("component_id") == F.col("id")).alias("kept"))
