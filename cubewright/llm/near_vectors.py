"""Near-duplicate embeddings through a pivot-permutation index.

A vector is described by the reference points nearest to it. Close vectors see
nearly the same ones, so candidates come from inverted lists of pivots: two
vectors are compared if their descriptions share enough pivots. Every
comparison is then decided by the cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubewright.llm.components import components, local_roots
from cubewright.llm.storage import stored

MIN_COSINE = 0.98
PIVOTS = 48      # reference points, drawn from the data by a hash of the id
FAR = 0.9        # cosine that no two drawn pivots reach, so that a large group of near copies supplies only one
NEAREST = 8      # of them describe a vector
SHARED = 4       # that two descriptions must have in common
BLOCK = 1_000    # vectors of one inverted list that one task compares with as many others


def _units(vectors) -> np.ndarray:
    rows = np.vstack(vectors).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def describe(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The `NEAREST` pivots of unit vectors, nearest first, and the same as bits of one integer."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :NEAREST]
    return order, np.bitwise_or.reduce(np.int64(1) << order.astype(np.int64), axis=1)


def far_apart(vectors: np.ndarray) -> np.ndarray:
    """The first `PIVOTS` unit vectors that are far from all those taken before them."""
    taken = vectors[:1]
    for vector in vectors[1:]:
        if len(taken) < PIVOTS and (taken @ vector).max() < FAR:
            taken = np.vstack([taken, vector])
    return taken


def _filled(pivots: np.ndarray | None, size: int) -> np.ndarray:
    """Pivots for vectors of one length; random directions make up for missing ones."""
    more = np.random.default_rng(size).normal(size=(PIVOTS - (0 if pivots is None else len(pivots)), size))
    more /= np.linalg.norm(more, axis=1, keepdims=True)
    return more if pivots is None else np.vstack([pivots, more])


def _describe(pivots: dict[int, np.ndarray]):
    """Add the description and the inverted lists in which a vector must appear.

    Two descriptions with `SHARED` common pivots have the lowest of them among
    the first `NEAREST - SHARED + 1` of each, in order of their numbers.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, rows in frame.groupby("size"):
                order, bits = describe(_units(rows["vector"]), _filled(pivots.get(size), size))
                lists = np.sort(order, axis=1)[:, :max(1, order.shape[1] - SHARED + 1)]
                yield rows.assign(bits=bits, pivot=list(lists.astype(np.int32)))
    return run


def _compare(min_cosine: float):
    """Links inside one block of an inverted list, or between two blocks of it.

    Returns per linked vector the number of rows it links with and the first
    vector it reaches. A pair belongs to the list of its lowest common pivot.
    """
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        low, high = key[-2:]
        unit, bits = _units(rows["vector"]), rows["bits"].to_numpy()
        block, copies = rows["block"].to_numpy(), rows["copies"].to_numpy()
        common = bits[:, None] & bits[None, :]
        pivot = int(rows["pivot"].iloc[0])
        linked = (unit @ unit.T >= min_cosine) & (np.bitwise_count(common) >= SHARED)
        linked &= (common & -common) == (1 << pivot)
        if low != high:
            linked &= block[:, None] != block[None, :]
        np.fill_diagonal(linked, False)
        left, right = np.nonzero(linked)
        ids = rows["id"].to_numpy()
        root = ids[local_roots(len(ids), left, right)]
        count = linked @ copies
        found = count > 0
        return pd.DataFrame({"id": ids[found], "links": count[found], "root": root[found]})
    return run


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link vectors of one label whose cosine is at least `min_cosine`.

    Returns one row per input row: the id, `n_links` (other rows linked
    directly), `component_id` (the smallest id that links reach, itself
    included) and `kept` (whether it is the id itself).

    Vectors that are null, zero or hold null or non-finite components link
    with nothing, nor do rows with a null label or id; only vectors of equal
    length are compared. Rows that repeat an id count as separate rows with a
    common component. Other columns are not read.

    Equal vectors are compared once and counted with their number of copies.
    The pivots are a sample of fixed size; every vector is indexed. A long
    inverted list is compared in pairs of blocks, each a task of its own.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                          F.col(label_col).cast("string").alias("label"))
    usable = rows.where(_usable()).withColumn("size", F.size("vector"))
    content = ["label", "size", "h1", "h2"]
    usable = usable.withColumns({"h1": F.xxhash64("vector"), "h2": F.hash("vector")})
    classes = stored(usable.groupBy(*content).agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies"), F.min("vector").alias("vector")))
    drawn = classes.select("size", "vector").orderBy(F.xxhash64("first_id", "h1")).limit(PIVOTS * 8).toPandas()
    kind = rows.schema["vector"].dataType.simpleString()
    described = classes.select(F.col("first_id").alias("id"), "label", "size", "copies", "vector").mapInPandas(
        _describe({size: far_apart(_units(group["vector"])) for size, group in drawn.groupby("size")}),
        f"id long, label string, size int, copies long, vector {kind}, bits long, pivot array<int>")
    listed = stored(described.withColumn("pivot", F.explode("pivot")))
    lists = ["label", "size", "pivot"]
    blocks = listed.groupBy(*lists).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = (listed.join(blocks, lists).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    links = stored(dealt.groupBy(*lists, "low", "high")
                   .applyInPandas(_compare(min_cosine), "id long, links long, root long"))

    found = links.groupBy("id").agg(F.sum("links").alias("links"))
    per_class = classes.drop("vector").join(found, F.col("id") == F.col("first_id"), "left").select(
        *content, "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    members = stored(usable.select("id", *content).join(per_class, content).select("id", "first_id", "n_links"))
    joined = components(links.select(F.col("root").alias("a"), F.col("id").alias("b")).unionByName(
        members.where("id <> first_id").select(F.col("first_id").alias("a"), F.col("id").alias("b")))).withColumnRenamed("node", "id")
    alone = rows.where(~F.coalesce(_usable(), F.lit(False))).select("id", F.lit(0).cast("long").alias("n_links"))
    return (members.select("id", "n_links").unionByName(alone).join(joined, "id", "left")
            .select(F.col("id").alias(id_col), "n_links", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def _usable() -> F.Column:
    """Whether a row can link at all."""
    faulty = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~faulty
            & F.exists("vector", lambda x: x != 0))
