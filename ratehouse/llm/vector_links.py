"""Link all pairs of vectors within a cosine limit, exactly.

On the unit sphere a cosine limit is a distance limit ``r``.  A few pivots split
the vectors into cells, each vector belonging to its nearest pivot.  By the
triangle inequality a vector can only be within ``r`` of a member of another
cell if it lies within ``r`` of the plane halfway between both pivots, so it is
copied to exactly those cells (of each pair of cells, only to the first).  Cells
are then compared independently, in blocks of bounded size, and give counts of
links and a spanning forest, never the pairs themselves.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.llm.components import connected_components, named_id, node_name
from ratehouse.llm.frames import column, staged

TILE = 512


def _units(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Groups of connected rows and columns of a boolean matrix, each linked to one row: (index, row).

    Columns count on from the number of rows.
    """
    n, across = len(linked), np.ascontiguousarray(linked.T)
    out, left = [], np.ones(n, dtype=bool)
    for first in range(n):
        if not left[first]:
            continue
        rows, cols = np.array([first]), np.empty(0, dtype=np.int64)
        left[first] = False
        seen = np.zeros(len(across), dtype=bool)
        while len(rows):
            new = np.flatnonzero(linked[rows].any(axis=0) & ~seen)
            seen[new] = True
            cols = np.concatenate((cols, new))
            rows = np.flatnonzero(across[new].any(axis=0) & left) if len(new) else new
            left[rows] = False
            out += [(int(r), first) for r in rows]
        out += [(n + int(c), first) for c in cols]
    return out


def _compare(limit: float):
    """Compare the two sides of one group of vectors."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        left, right = pdf[pdf["side"] == 0], pdf[pdf["side"] == 1]
        same = not len(right) and len(left) and left["alone"].iloc[0]
        if same:
            right = left
        links, counts = [], np.zeros((2, max(len(left), len(right))), dtype=np.int64)
        nodes = (left["node"].to_numpy(), right["node"].to_numpy())
        if len(left) and len(right):
            x = _units(left["vector"])
            y = x if same else _units(right["vector"])
            coarse, copies = y.astype(np.float32).T.copy(), (left["copies"].to_numpy(), right["copies"].to_numpy())
            mask = np.zeros((len(x), len(y)), dtype=bool)
            for at in range(0, len(x), TILE):
                near = x[at:at + TILE].astype(np.float32) @ coarse >= limit - 1e-4
                i, j = np.nonzero(near)
                for k in range(0, len(i), 1 << 18):
                    a, b = i[k:k + (1 << 18)] + at, j[k:k + (1 << 18)]
                    exact = np.einsum("ij,ij->i", x[a], y[b]) >= limit
                    if same:
                        exact &= a != b
                    a, b = a[exact], b[exact]
                    mask[a, b] = True
                    counts[0] += np.bincount(a, copies[1][b], counts.shape[1]).astype(np.int64)
                    if not same:
                        counts[1] += np.bincount(b, copies[0][a], counts.shape[1]).astype(np.int64)
            rows, cols = np.flatnonzero(mask.any(axis=1)), np.flatnonzero(mask.any(axis=0))
            if len(rows):
                names = np.concatenate((nodes[0][rows], nodes[1][cols]))
                links = [(names[a], names[b]) for a, b in _forest(mask[np.ix_(rows, cols)])]
        found = [(nodes[s][k], nodes[s][k], int(counts[s, k])) for s in range(2) for k in np.flatnonzero(counts[s][:len(nodes[s])])]
        found += [(a, b, 0) for a, b in links if a != b]
        return pd.DataFrame(found, columns=["a", "b", "links"]).astype({"links": "int64"})

    return run


def link_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", limit: float = 0.9,
                 pivots: int = 16, block_rows: int = 4096) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors with a cosine of ``limit`` (above 0) or
    more, ``component_id`` is the smallest id that links lead to, and ``kept``
    marks the vector that bears it.  Vectors that are null, empty, zero or hold
    null or non-finite numbers link with nothing, nor do vectors of different
    lengths with each other.  A row with a null id is not compared: it has no
    links, no component and is not kept.  Equal vectors are compared once and
    counted as often as they occur.

    ``pivots`` and ``block_rows`` only shape the work: every pair that can link
    meets in exactly one group of at most ``2 * block_rows`` expected rows.
    """
    v = column(vector)
    rows = vectors.select(column(vec_id).alias("vec_id"), v.alias("vector")).withColumn(
        "usable", F.coalesce(F.col("vec_id").isNotNull() & (F.size("vector") > 0)
                             & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                             & F.exists("vector", lambda x: x != 0), F.lit(False)))
    usable = rows.where("usable")
    kinds = staged(usable.groupBy("vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
                   .withColumn("node", node_name(F.col("first"), F.hex(F.xxhash64("vector")))), "vector-kinds")
    chosen = [np.array(r[0], dtype=np.float64) for r in
              kinds.orderBy(F.xxhash64("vector", F.lit(1)), "node").limit(pivots).select("vector").collect()]
    centres = {n: np.stack([c / np.abs(c).max() / np.linalg.norm(c / np.abs(c).max()) for c in chosen if len(c) == n])
               for n in {len(c) for c in chosen}}
    reach = math.sqrt(2 - 2 * limit) + 1e-6

    def place(batches):
        for pdf in batches:
            sizes = pdf["vector"].map(len).to_numpy()
            home, visits = np.zeros(len(pdf), dtype=np.int64), [[] for _ in range(len(pdf))]
            for n in set(sizes) & set(centres):
                at, c = np.flatnonzero(sizes == n), centres[n]
                near = _units(pdf["vector"].iloc[at]) @ c.T
                best = near.argmax(axis=1)
                gap = np.linalg.norm(c[best][:, None, :] - c[None], axis=2)
                inside = near[np.arange(len(at)), best][:, None] - near <= reach * gap + 1e-9
                for k, i in enumerate(at):
                    home[i], visits[i] = best[k], np.flatnonzero(inside[k, :best[k]])
            yield pd.DataFrame({"node": pdf["node"], "copies": pdf["copies"], "vector": pdf["vector"],
                                "length": sizes, "home": home, "visits": visits})

    kind = kinds.schema["vector"].dataType.simpleString()
    placed = staged(kinds.select("node", "copies", "vector").mapInPandas(
        place, f"node string, copies long, vector {kind}, length long, home long, visits array<long>"), "vector-cells")
    members = placed.select("node", "copies", "vector", "length", F.col("home").alias("cell"), F.lit(True).alias("own")).unionByName(
        placed.select("node", "copies", "vector", "length", F.explode("visits").alias("cell"), F.lit(False).alias("own")))
    # Blocks of a cell: its own vectors first, then the visitors.  Own blocks meet
    # themselves and every later block.
    blocks = members.groupBy("length", "cell").agg(
        F.greatest(F.lit(1), F.ceil(F.count_if("own") / block_rows)).alias("owned"),
        F.ceil(F.count_if(~F.col("own")) / block_rows).alias("visited"))
    spread = members.join(F.broadcast(blocks), ["length", "cell"]).withColumn(
        "block", F.when(F.col("own"), F.pmod(F.xxhash64("node"), "owned"))
        .otherwise(F.col("owned") + F.pmod(F.xxhash64("node"), "visited")))
    last = F.col("owned") + F.col("visited") - 1
    as_left = F.when(F.col("own"), F.transform(F.sequence("block", last), lambda x: F.struct(
        F.col("block").alias("i"), x.alias("j"), F.lit(0).alias("side"))))
    as_right = F.when((F.col("block") > 0), F.transform(
        F.sequence(F.lit(0).cast("long"), F.least(F.col("block"), F.col("owned")) - 1),
        lambda x: F.struct(x.alias("i"), F.col("block").alias("j"), F.lit(1).alias("side"))))
    none = F.array().cast("array<struct<i:bigint,j:bigint,side:int>>")
    groups = spread.select("node", "copies", "vector", "length", "cell", F.explode(
        F.concat(F.coalesce(as_left, none), F.coalesce(as_right, none))).alias("g")).select(
        "node", "copies", "vector", "length", "cell", "g.*").withColumn("alone", F.col("i") == F.col("j"))
    found = staged(groups.groupBy("length", "cell", "i", "j").applyInPandas(
        _compare(limit), "a string, b string, links long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    parts = connected_components(found.where("a != b"), "a", "b")
    result = (kinds.join(counts, "node", "left").join(parts, "node", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        named_id(F.coalesce("component", "node")).alias("component_id"))
        .withColumn("usable", F.lit(True)))
    return (rows.join(result, ["vector", "usable"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))
