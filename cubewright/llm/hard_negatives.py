"""Hard negatives for contrastive training: vectors of other labels that score almost as high as a positive.

Scores are exact inner products of vectors on an integer grid. Within a block
of anchors a spanning tree joins each anchor to a near one. For a candidate c,
the score at an anchor lies within distance(anchor, parent) * |c| of the score at
its parent, so one score bounds the next along the tree, and a candidate is
scored anew only where these bounds reach into the scores still asked for.

Anchors and candidates meet block by block: each pair of blocks is one group, of
bounded size, that returns its best few candidates per anchor.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cubewright.llm.storage import stored

GRID = 256
POSITIVES = 5
NEGATIVES = 3
WINDOW = (50, 95)            # a negative's score in percent of the positive's
ANCHOR_BLOCK = 2_048
CANDIDATE_BLOCK = 32_768
FIRST, CHUNK = 64, 2_048     # candidates bounded at a time, at first and at most
LONG = 2**63 - 1


def _matrix(rows: pd.Series, width: int, grid: int) -> np.ndarray:
    """Vectors on the integer grid as one matrix; shorter ones end in zeros."""
    out = np.zeros((len(rows), width))
    for k, row in enumerate(rows):
        out[k, :len(row)] = row
    return np.floor(out * grid)


def spanning_tree(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order, parent and edge length of the minimum spanning tree, grown from the first anchor."""
    n = len(anchors)
    square = np.einsum("ij,ij->i", anchors, anchors)
    order, parent = np.zeros(n, np.int64), np.full(n, -1)
    nearest, via = np.full(n, np.inf), np.zeros(n, np.int64)
    outside = np.ones(n, bool)
    at = 0
    for step in range(n):
        order[step] = at
        outside[at] = False
        apart = np.maximum(square + square[at] - 2 * (anchors @ anchors[at]), 0)
        closer = outside & (apart < nearest)
        nearest[closer], via[closer] = apart[closer], at
        if step + 1 < n:
            at = int(np.argmin(np.where(outside, nearest, np.inf)))
            parent[at] = via[at]
    edge = np.zeros(n)
    has = parent >= 0
    edge[has] = np.linalg.norm(anchors[has] - anchors[parent[has]], axis=1)
    return order, parent, edge


def exact_scores(candidates: np.ndarray, anchor: np.ndarray, small: bool) -> np.ndarray:
    """Inner products as whole numbers; beyond the range of a long they stop at its ends."""
    if small:
        return (candidates @ anchor).astype(np.int64)
    whole = [int(v) for v in anchor]
    return np.array([max(-LONG, min(LONG, sum(int(v) * w for v, w in zip(row, whole)))) for row in candidates], np.int64)


class _Best:
    """The best `most` candidates of one request, by score and then smaller id."""

    def __init__(self, low: int, high: int, most: int):
        self.low, self.high, self.most = low, high, most
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.low) & (scores <= self.high)
        if not fits.any():
            return
        scores, ids = np.append(self.scores, scores[fits]), np.append(self.ids, ids[fits])
        first = np.lexsort((ids, -scores))[:self.most]
        self.scores, self.ids = scores[first], ids[first]
        if len(first) == self.most:  # only equal or higher scores can still enter
            self.low = max(self.low, int(self.scores[-1]))


def search_block(anchors: np.ndarray, anchor_ids: np.ndarray, anchor_labels: np.ndarray, asked: list[list[_Best]],
                 candidates: np.ndarray, ids: np.ndarray, labels: np.ndarray, same_label: bool) -> int:
    """Offer to every anchor's requests the candidates that can meet them; returns how many were scored."""
    order, parent, edge = spanning_tree(anchors)
    scored = 0
    end = 0
    while end < len(ids):
        # The first few candidates set the scores that later ones must reach.
        begin, end = end, min(len(ids), end + min(CHUNK, max(FIRST, end)))
        rows, own_ids, own_labels = candidates[begin:end], ids[begin:end], labels[begin:end]
        norm = np.linalg.norm(rows, axis=1)
        small = norm.max(initial=0) * np.linalg.norm(anchors, axis=1).max(initial=0) < 2.0**52
        low, high = np.empty((len(anchors), len(rows))), np.empty((len(anchors), len(rows)))
        for at in order:
            if parent[at] < 0:
                low[at], high[at] = -np.inf, np.inf
            else:
                reach = edge[at] * norm * (1 + 1e-9) + 1e-6
                low[at], high[at] = low[parent[at]] - reach, high[parent[at]] + reach
            wanted = asked[at]
            near = (own_labels == anchor_labels[at]) == same_label
            near &= own_ids != anchor_ids[at]
            if parent[at] >= 0:
                least = min((w.low for w in wanted), default=np.inf)
                near &= (high[at] >= least) & (low[at] <= max((w.high for w in wanted), default=-np.inf))
                again = np.flatnonzero(near)
            else:
                again = np.arange(len(rows))  # the tree's first anchor bounds all others
            if not len(again):
                continue
            scores = exact_scores(rows[again], anchors[at], small)
            low[at, again] = high[at, again] = scores
            scored += len(again)
            keep = near[again]
            for want in wanted:
                want.offer(scores[keep], own_ids[again][keep])
    return scored


def _search(same_label: bool, grid: int):
    """Grouped function over a block of anchors with their requests and a block of candidates."""
    columns = ["anchor_id", "positive_id", "positive_score", "id", "score"]

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({c: np.zeros(0, np.int64) for c in columns})
        width = max(left["vector"].map(len).max(), right["item_vector"].map(len).max())
        asked = [[_Best(*w) for w in zip(*(np.asarray(row[c], object) for c in ("lows", "highs", "mosts")))]
                 for _, row in left.iterrows()]
        search_block(_matrix(left["vector"], width, grid), left["id"].to_numpy(), left["label"].to_numpy(), asked,
                     _matrix(right["item_vector"], width, grid), right["item"].to_numpy(), right["item_label"].to_numpy(),
                     same_label)
        found = [(anchor, positive, score, i, s)
                 for anchor, positives, scores, wants in zip(left["id"], left["positives"], left["scores"], asked)
                 for positive, score, want in zip(positives, scores, wants) for i, s in zip(want.ids, want.scores)]
        return pd.DataFrame(found, columns=columns).astype(np.int64)
    return search


def _best(anchors: DataFrame, items: DataFrame, same_label: bool, most: int, grid: int) -> DataFrame:
    """The best candidates of every request over all items: adds `rank` to what `_search` returns."""
    spark = items.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    anchor_blocks = max(1, -(-anchors.count() // ANCHOR_BLOCK))
    blocks = max(tasks, -(-items.count() // CANDIDATE_BLOCK))

    def own(n: int) -> F.Column:
        return F.pmod(F.xxhash64("id"), F.lit(n))

    def each(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    left = anchors.withColumn("a", own(anchor_blocks)).withColumn("b", each(blocks)).groupBy("a", "b")
    right = items.select(F.col("id").alias("item"), F.col("label").alias("item_label"), F.col("vector").alias("item_vector"),
                         own(blocks).alias("y"), each(anchor_blocks).alias("x")).groupBy("x", "y")
    found = left.cogroup(right).applyInPandas(
        _search(same_label, grid), "anchor_id long, positive_id long, positive_score long, id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(vectors: DataFrame, anchors: F.Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES,
                        window: tuple[int, int] = WINDOW, grid: int = GRID) -> DataFrame:
    """Negatives for the rows that the condition `anchors` selects.

    Vectors are rounded down to multiples of 1/`grid`, and a score is the inner
    product in units of the grid. An anchor's positives are its best `positives`
    other rows of the same label. For each of them, the negatives are the best
    `negatives` rows of other labels that score between `window[0]` and
    `window[1]` percent of the positive. Ties go to the smaller id. Returns
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; a positive without negatives gives no rows.

    Rows without an id, label or vector take no part, nor do vectors with null,
    infinite or undefined components. Shorter vectors count as ending in zeros.
    Of rows that repeat an id, the one with the smallest label and vector counts.
    Other columns are not read, and an empty table gives an empty result.
    """
    sound = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    items = stored(rows.where("id is not null and label is not null and vector is not null").where(sound)
                   .groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*"))
    chosen = items.where("anchor").drop("anchor")
    items = items.drop("anchor")

    def asking(low, high, most, positive=F.array(F.lit(0)), score=F.array(F.lit(0))) -> list:
        return [c.cast("array<long>").alias(name) for name, c in
                (("lows", low), ("highs", high), ("mosts", most), ("positives", positive), ("scores", score))]

    first = chosen.select("*", *asking(F.array(F.lit(-LONG)), F.array(F.lit(LONG)), F.array(F.lit(positives))))
    likes = (_best(first, items, True, positives, grid).groupBy("anchor_id")
             .agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("p")))
    # Whole scores s with window[0] * positive <= 100 * s <= window[1] * positive.
    hundred = F.lit(100).cast("decimal(20,0)")

    def bound(percent: int, up: bool) -> F.Column:
        def one(p):
            share = p["score"].cast("decimal(20,0)") * percent / hundred
            return (F.ceil(share) if up else F.floor(share)).cast("long")
        return F.transform("p", one)

    second = chosen.join(likes, F.col("id") == F.col("anchor_id")).select(
        "id", "label", "vector", *asking(bound(window[0], True), bound(window[1], False),
                                         F.transform("p", lambda p: F.lit(negatives)), F.col("p.id"), F.col("p.score")))
    return _best(stored(second), items, False, negatives, grid).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
