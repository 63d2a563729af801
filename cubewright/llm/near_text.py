"""Near-duplicate documents by word shingles: an LSH forest proposes, full shingle sets decide.

Every distinct shingle set gets a MinHash signature. The forest sorts the
signatures in several orders, each starting at other hash functions; within an
order, neighbours share the longest prefixes, so dense regions compare at
greater depth than sparse ones without any fixed bucket. Neighbours that look
alike form loose clusters, and all sets of a cluster are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubewright.llm.components import components, local_roots
from cubewright.llm.storage import stored
from cubewright.llm.words import chunks, find_words, mix, run_hashes, spaced_words, spans

SHINGLE = 5
TREES = 16
DEPTH = 3                # leading hash values that neighbours must share
SIGNATURE = TREES * DEPTH
NEIGHBOURS = 4
LOOKS_ALIKE = 0.6        # share of equal signature values
CLUSTER = 2_000          # documents compared in one go
_SEEDS = np.random.default_rng(11).integers(1, 2**63, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, text after text in ascending order, and their number per text."""
    words = find_words(data, offsets, spaced_words(lower=True))
    hashes, start = words.runs(size)
    owner = words.owner()[start]
    for text in np.flatnonzero((words.counts > 0) & (words.counts < size)):
        own = words.hashes[words.first[text]:words.first[text] + words.counts[text]]
        hashes, owner = np.append(hashes, run_hashes(own, len(own))), np.append(owner, text)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], np.bincount(owner[fresh], minlength=len(offsets) - 1)


def signatures(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """MinHash values (n, SIGNATURE) of non-empty consecutive sets."""
    start = np.cumsum(counts) - counts
    out = np.empty((len(counts), SIGNATURE), ">u4")
    for k, seed in enumerate(_SEEDS):
        out[:, k] = np.minimum.reduceat((hashes * seed) >> np.uint64(32), start)
    return out


def _binary(rows: np.ndarray) -> pa.Array:
    """A binary column of the rows of a two-dimensional array."""
    width = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets),
                                                          pa.py_buffer(np.ascontiguousarray(rows).tobytes())])


def _describe(size: int, with_sets: bool):
    """Per text: id, set size, a 128-bit digest of the set, and its signature or the set itself."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in chunks(batch["text"]):
                hashes, counts = shingle_sets(data, offsets, size)
                filled = np.flatnonzero(counts)
                start = (np.cumsum(counts) - counts)[filled]
                digest = np.zeros((2, len(counts)), np.uint64)
                content = [b""] * len(counts)
                if len(filled):
                    digest[0, filled] = np.add.reduceat(mix(hashes), start)
                    digest[1, filled] = np.add.reduceat(mix(hashes ^ _SEEDS[0]), start)
                    rows = (signatures(hashes, counts[filled]) if not with_sets
                            else [hashes[s:s + n] for s, n in zip(start, counts[filled])])
                    for text, row in zip(filled, rows):
                        content[text] = row.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(begin, end - begin), pa.array(counts.astype(np.int64)),
                     pa.array(digest[0].view(np.int64)), pa.array(digest[1].view(np.int64)),
                     pa.array(content, pa.binary())], ["id", "n_shingles", "d1", "d2", "content"])
    return describe


def _described(docs: DataFrame, size: int, with_sets: bool) -> DataFrame:
    return docs.mapInArrow(_describe(size, with_sets), "id long, n_shingles long, d1 long, d2 long, content binary")


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per set and tree; the sort key starts with the tree's own hash values in full."""
    for batch in batches:
        n = len(batch)
        if not n:
            continue
        signature = np.frombuffer(b"".join(batch["content"].to_pylist()), np.uint8).reshape(n, SIGNATURE, 4)
        for tree in range(TREES):
            own = slice(DEPTH * tree, DEPTH * (tree + 1))
            rest = np.roll(signature[:, :, 3], -DEPTH * (tree + 1), axis=1)[:, :SIGNATURE - DEPTH]
            key = np.hstack([np.full((n, 1), tree, np.uint8), signature[:, own].reshape(n, -1), rest])
            yield pa.RecordBatch.from_arrays([_binary(key), batch["id"]], ["key", "id"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins nearby rows of a sorted order that share the leading values and look alike.

    Rows joined directly or by way of others are returned as a star around their
    smallest id. Different orders then mostly name the same pairs.
    """
    lead, width = 1 + 4 * DEPTH, 1 + 4 * DEPTH + SIGNATURE - DEPTH
    keys, ids = np.zeros((0, width), np.uint8), np.zeros(0, np.int64)
    for batch in batches:
        fresh = np.frombuffer(b"".join(batch["key"].to_pylist()), np.uint8).reshape(-1, width)
        keys, ids = np.vstack([keys, fresh]), np.append(ids, batch["id"].to_numpy())
        found = []
        for gap in range(1, NEIGHBOURS + 1):
            at = np.flatnonzero((keys[gap:, :lead] == keys[:-gap, :lead]).all(1))
            alike = DEPTH + (keys[at + gap, lead:] == keys[at, lead:]).sum(1)
            at = at[alike >= LOOKS_ALIKE * SIGNATURE]
            found.append((at, at + gap))
        a, b = (np.concatenate(c) for c in zip(*found))
        by_id = np.argsort(ids, kind="stable")
        place = np.argsort(by_id)
        root = local_roots(len(ids), place[a], place[b])
        at = np.flatnonzero(root != np.arange(len(ids)))
        yield pa.RecordBatch.from_arrays([pa.array(ids[by_id[root[at]]]), pa.array(ids[by_id[at]])], ["a", "b"])
        keys, ids = keys[-NEIGHBOURS:], ids[-NEIGHBOURS:]


def linked_sets(sets: list[np.ndarray], percent: int, asked: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sets whose shared part is at least `percent` % of their union, by exact counts.

    With `asked`, only pairs of one of the first `asked` sets and a later one.
    """
    size = np.array([len(s) for s in sets])
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), size)
    order = np.argsort(code, kind="stable")
    holders, per_code = owner[order], np.bincount(code)
    first = np.cumsum(per_code) - per_code
    begin = np.cumsum(size) - size
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for k in range(len(sets) - 1 if asked is None else asked):
        after = k + 1 if asked is None else asked
        own = code[begin[k]:begin[k] + size[k]]
        own = own[per_code[own] > 1]
        shared = np.bincount(holders[spans(first[own], per_code[own])], minlength=len(sets))[after:]
        near = np.flatnonzero(100 * shared >= percent * (size[k] + size[after:] - shared)) + after
        left.append(np.full(len(near), k))
        right.append(near)
    return np.concatenate(left), np.concatenate(right)


def _reached(ids, contents, percent: int, asked: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Documents with links, as (first one reached, document) instead of all pairs."""
    left, right = linked_sets([np.frombuffer(c, np.uint64) for c in contents], percent, asked)
    root = local_roots(len(ids), left, right)
    at = np.flatnonzero(root != np.arange(len(ids)))
    ids = np.asarray(ids, np.int64)
    return ids[root[at]], ids[at]


def _verify(percent: int):
    """Links within runs of equal `cluster`."""
    def links(ids: list[int], contents: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in _reached(ids, contents, percent)], ["a", "b"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, contents = None, [], []
        for batch in batches:
            for cluster, doc, content in zip(*(batch[c].to_pylist() for c in ("cluster", "id", "content"))):
                if cluster != now or len(ids) >= CLUSTER:
                    if len(ids) > 1:
                        yield links(ids, contents)
                    now, ids, contents = cluster, [], []
                ids.append(doc)
                contents.append(content)
        if len(ids) > 1:
            yield links(ids, contents)
    return verify


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                    percent: int = 80) -> DataFrame:
    """Group documents whose sets of `shingle`-word shingles overlap by `percent` % of their union or more.

    Words are separated by white space, A-Z lower-cased; a document of fewer
    words has its whole word sequence as one shingle. Returns one row per
    input row: the id, `n_shingles`, `component_id` (the smallest id that
    links reach) and `kept` (whether it is the id itself).

    Null texts and texts without words have no shingles and no links. Rows
    that repeat an id are one document with several texts. A row without an id
    has no component and is kept. Other columns are not read.

    Clusters of up to 2,000 distinct texts are compared completely. Larger
    ones are first compared in stretches of that length in each of the
    forest's sorted orders, where the members most alike are next to each
    other. What these links leave outside the cluster's largest group is then
    compared with the whole cluster, block by block, so no two groups stay
    apart that a link joins.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = stored(_described(texts, shingle, with_sets=False))
    classes = (described.where("n_shingles > 0 and id is not null").groupBy("d1", "d2")
               .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")))
    copies = stored(classes.where("first_id <> last_id"))
    single = described.where("n_shingles > 0 and id is not null").join(
        copies.select("d1", "d2", "first_id"), ["d1", "d2"], "left").where("first_id is null or first_id = id")
    signed = single.select("id", "content")
    planted = signed.mapInArrow(_plant, "key binary, id long")
    alike = (planted.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(_neighbours, "a long, b long"))
    clusters = stored(components(alike))
    links = stored(_links(texts, signed, clusters, shingle, percent))
    copied = (described.join(copies, ["d1", "d2"]).where("id <> first_id")
              .select(F.col("first_id").alias("a"), F.col("id").alias("b")))
    found = components(links.unionByName(copied)).withColumnRenamed("node", "id")
    return (described.select("id", "n_shingles").join(found, "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def _links(texts: DataFrame, signed: DataFrame, clusters: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Confirmed links inside loose clusters, on the full shingle sets of their members."""
    sizes = clusters.groupBy("component").agg(F.count("*").alias("members"))
    members = clusters.withColumnRenamed("node", "id").join(sizes, "component")
    sets = _described(texts.join(members.select("id"), "id", "left_semi"), shingle, with_sets=True).select("id", "content")
    small = (members.where(F.col("members") <= CLUSTER).join(sets, "id")
             .select(F.col("component").alias("cluster"), "id", "content")
             .repartition("cluster").sortWithinPartitions("cluster", "id"))
    verify = _verify(percent)
    found = small.mapInArrow(verify, "a long, b long")
    large = stored(members.where(F.col("members") > CLUSTER).select("component", "id"))
    if large.isEmpty():
        return found
    ordered = (signed.join(large.select("id"), "id", "left_semi").mapInArrow(_plant, "key binary, id long")
               .join(large, "id").join(sets, "id")
               .select(F.concat_ws("-", "component", F.hex(F.substring("key", 1, 1))).alias("cluster"), "key", "id", "content")
               .repartitionByRange("cluster", "key").sortWithinPartitions("cluster", "key"))
    found = found.unionByName(stored(ordered.select("cluster", "id", "content").mapInArrow(verify, "a long, b long")))
    rest = stored(_outside_largest(large, found))
    return found if rest.isEmpty() else found.unionByName(_against_all(rest, large, sets, percent))


def _outside_largest(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members that `links` do not join to the largest group of their cluster."""
    groups = components(links).select(F.col("node").alias("id"), F.col("component").alias("root"))
    grouped = members.join(groups, "id", "left").withColumn("root", F.coalesce("root", "id"))
    largest = (grouped.groupBy("component", "root").agg(F.count("*").alias("n"))
               .groupBy("component").agg(F.max_by("root", F.struct("n", "root")).alias("largest")))
    return grouped.join(largest, "component").where("root <> largest").select("component", "id")


def _against_all(rest: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between `rest` and all members of the same cluster; each pair of blocks is a group of its own."""
    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("component").agg(F.ceil(F.count("*") * 2 / CLUSTER).cast("int").alias(name))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["asked", "id"], ascending=[False, True])
        a, b = _reached(rows["id"], rows["content"], percent, int(rows["asked"].sum()))
        return pd.DataFrame({"a": a, "b": b})

    def own(n: str) -> F.Column:
        return F.pmod(F.xxhash64("id"), F.col(n)).cast("int")

    def each(n: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    sizes = blocks(rest, "n").join(blocks(members, "m"), "component")
    asked = rest.join(sizes, "component").select("component", "id", F.lit(True).alias("asked"), own("n").alias("x"), each("m").alias("y"))
    others = members.join(sizes, "component").select("component", "id", F.lit(False).alias("asked"), each("n").alias("x"), own("m").alias("y"))
    return (asked.unionByName(others).join(sets, "id").groupBy("component", "x", "y")
            .applyInPandas(compare, "a long, b long"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Keep one document of every group that `near_duplicates` finds, with all columns.

    Rows that repeat an id are one document and stay or go together; rows
    without an id stay.
    """
    copies = stored(near_duplicates(docs, id_col, text_col, **options).where("not kept").select(
        F.col(id_col).alias("copied_id")).distinct())
    return docs.join(copies, docs[id_col] == copies.copied_id, "left_anti")
