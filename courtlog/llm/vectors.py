"""Near-duplicate embeddings within a label, found through randomised binary codes.

Unit vectors are turned by a random rotation and reduced to the signs of their
coordinates, with one stored factor per vector: its inner product with its own code. With
that factor the code gives an unbiased estimate of the cosine to any other vector, and a
bound on its error. Only pairs whose upper bound reaches the threshold are computed again
from the vectors in double precision.

Equal vectors are compared once. Each label is dealt into blocks of bounded size, and a task
compares two blocks. It returns per vector a number of links and one neighbour group, never
the pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlog.llm.components import connected_components
from courtlog.llm.scratch import Scratch

#: Vectors of a label in one block, about.
BLOCK = 2048

#: Width of the confidence interval in standard errors; at 6 next to no pair is missed.
CONFIDENCE = 6.0


def rotation(size: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rotated unit vectors, their sign codes, and the inner product of each with its code."""
    turned = units @ rotation(units.shape[1])
    codes = np.where(turned >= 0, 1.0, -1.0) / math.sqrt(units.shape[1])
    return turned, codes, np.einsum("ij,ij->i", turned, codes)


def close_pairs(units: np.ndarray, left: np.ndarray, right: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``i`` in ``left`` and ``j`` in ``right`` of pairs of rows with cosine ``least`` or more.

    ``left`` and ``right`` are positions in ``units``; a pair within both is given once.
    """
    turned, codes, factors = encode(units)
    # No pair at the threshold can stray further than its sine, whatever the chance.
    stray = min(CONFIDENCE / math.sqrt(max(1, units.shape[1] - 1)), math.sqrt(1 - min(1, least) ** 2))
    slack = stray * np.sqrt((1 - factors**2).clip(0)) / factors
    found = [np.zeros((2, 0), np.int64)]
    for at in range(0, len(left), 512):
        rows = left[at : at + 512]
        estimate = (codes[rows].astype(np.float32) @ turned[right].astype(np.float32).T) / factors[rows, None].astype(np.float32)
        i, j = np.nonzero(estimate >= (least - slack[rows] - 1e-5)[:, None].astype(np.float32))
        i, j = rows[i], right[j]
        i, j = i[i < j], j[i < j]
        for k in range(0, len(i), 1 << 16):
            a, b = i[k : k + (1 << 16)], j[k : k + (1 << 16)]
            sure = np.einsum("ij,ij->i", units[a], units[b]) >= least
            found.append(np.stack((a[sure], b[sure])))
    return tuple(np.concatenate(found, axis=1))


def groups(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position reachable from each of ``n`` positions over links ``a, b``."""
    root = np.arange(n)
    while True:
        low = root.copy()
        np.minimum.at(low, a, root[b])
        np.minimum.at(low, b, root[a])
        low = low[low]
        if (low == root).all():
            return root
        root = low


def near_vectors(vectors: DataFrame, scratch: Scratch, least: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors(vec_id, embedding, label)``.

    Two vectors are linked if they share a label and their cosine is ``least`` or more.
    ``component_id`` is the smallest ``vec_id`` reachable over links. Vectors that are null
    or zero or hold null or non-finite components link with nothing, nor do vectors without
    a label or id, or of different length. ``vec_id`` must be unique where it is not null.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where("vec_id is not null and label is not null and size(embedding) > 0")
    usable = usable.where(finite & F.exists(values, lambda x: x != 0)).select("vec_id", "label", values.alias("vector"))
    same = usable.groupBy("label", "vector").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    distinct = scratch.save(same.withColumn("width", F.size("vector")))
    sizes = distinct.groupBy("label", "width").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    dealt = distinct.join(sizes, ["label", "width"]).withColumn("block", F.pmod(F.xxhash64("first"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    paired = dealt.withColumn("other", other).select(
        "label", "width", "first", "copies", "vector", "block",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("first", ignore_index=True)
        matrix = np.stack(rows["vector"].to_numpy())
        matrix = matrix / np.abs(matrix).max(1, keepdims=True)  # no overflow in the norm
        units = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        low = np.flatnonzero(rows["block"] == rows["low"])
        high = np.flatnonzero(rows["block"] == rows["high"])
        a, b = close_pairs(units, low, high, least)
        if rows["low"][0] != rows["high"][0]:
            c, d = close_pairs(units, high, low, least)
            a, b = np.append(a, c), np.append(b, d)
        copies = rows["copies"].to_numpy()
        links = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
        first = rows["first"].to_numpy()
        out = pd.DataFrame({"first": first, "links": links.astype(np.int64), "tied": first[groups(len(rows), a, b)]})
        return out[out["links"] > 0]

    kind = vectors.schema["vec_id"].dataType.simpleString()
    cells = paired.groupBy("label", "width", "low", "high")
    linked = scratch.save(cells.applyInPandas(compare, f"first {kind}, links long, tied {kind}"))
    found = connected_components(linked.select(F.col("first").alias("a"), F.col("tied").alias("b")), scratch)
    links = linked.groupBy("first").agg(F.sum("links").alias("links"))
    firsts = distinct.select("label", "vector", "first", "copies").join(links, "first", "left")
    firsts = firsts.join(found.withColumnRenamed("node", "first"), "first", "left").select(
        "label", "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"),
    )
    members = usable.join(firsts, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    rest = vectors.select("vec_id").join(members.withColumnRenamed("vec_id", "__id"), F.col("vec_id") == F.col("__id"), "left")
    component = F.coalesce("component_id", "vec_id")
    return rest.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.equal_null("vec_id", component).alias("kept"),
    )
