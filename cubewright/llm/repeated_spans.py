"""Remove passages that already occurred earlier in the corpus, word for word.

A passage of `window` words can only repeat if every shorter stretch inside it
repeats. So the search starts with short stretches and doubles their length:
each level looks only at windows that survived the one before, in the
documents that still have any, until the full length is reached or no
candidates are left. Each level represents a window by the smallest hash of
its stretches, which equal windows share and neighbouring windows mostly have
in common, so a level moves a fraction of the words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubewright.llm.storage import stored
from cubewright.llm.words import (HashSet, Words, chunks, find_words, inside, mix, run_hashes, sliding_minimum,
                                  spaced_words, winnow)

WINDOW = 20
_SECOND = np.uint64(0x5851F42D4C957F2D)


def marks(words: Words, window: int, length: int, known: tuple[int, HashSet] | None) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of `length` words that represent some whole window: their first words and hashes.

    With `known`, only windows count whose representative at that earlier
    length is in the set, which holds hashes joined with the text's number.
    """
    n = len(words.hashes) - window + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    alive = inside(words.first, words.counts, window, n)
    if known:
        at = np.flatnonzero(alive)
        earlier = winnow(words.hashes, window, known[0])[at]
        alive[:] = False
        alive[at[known[1].find(_within(earlier, words.owner()[at]))[0]]] = True
    hashes = run_hashes(words.hashes, length)
    width = window - length + 1
    least = ~np.where(alive, sliding_minimum(hashes, width), 0)
    border = np.full(width - 1, ~np.uint64(0))
    largest = ~sliding_minimum(np.concatenate([border, least, border]), width)
    at = np.flatnonzero((largest == hashes) & (largest > 0))
    return at, hashes[at]


def _within(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    return mix(hashes + mix(owner.astype(np.uint64) + _SECOND))


def _lists(owner: np.ndarray, n_texts: int, values: pa.Array) -> pa.ListArray:
    counts = np.bincount(owner, minlength=n_texts)
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), values)


def kept_texts(words: Words, kept: np.ndarray) -> Iterator[bytes]:
    """Per text, its kept words joined by one space."""
    owner = words.owner()[kept]
    start, end = words.start[kept], words.end[kept]
    later = np.append(False, owner[1:] == owner[:-1])[:len(owner)]
    edge = np.zeros(len(words.data) + 1, np.int8)
    edge[end] -= 1
    np.add.at(edge, start - later, 1)
    data = words.data[np.cumsum(edge[:-1], dtype=np.int8) > 0].tobytes()
    at = 0
    for size in np.bincount(owner, end - start + later, len(words.counts)).astype(int).tolist():
        yield data[at:at + size]
        at += size


def _survey(window: int, length: int):
    """Per text: word count, checksum of its words, and the marks of the first level."""
    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in chunks(batch["text"]):
                words = find_words(data, offsets, spaced_words(lower=False))
                at, hashes = marks(words, window, length, None)
                sums = [hashlib.sha256(t).hexdigest() for t in kept_texts(words, np.ones(len(words.hashes), bool))]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(begin, end - begin), pa.array(words.counts.astype(np.int64)), pa.array(sums),
                     _lists(words.owner()[at], end - begin, pa.array(hashes.view(np.int64)))],
                    ["id", "n_words", "checksum", "marks"])
    return survey


def _extend(window: int, before: int, length: int):
    """Marks of the next level, and where they start, for windows whose earlier mark is in the column `shared`."""
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in chunks(batch["text"]):
                part = batch.slice(begin, end - begin)
                words = find_words(data, offsets, spaced_words(lower=False))
                owner = np.repeat(np.arange(len(part)), part["shared"].value_lengths().to_numpy(zero_copy_only=False))
                shared = part["shared"].flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                at, hashes = marks(words, window, length, (before, HashSet(_within(shared, owner))))
                owner = words.owner()[at]
                yield pa.RecordBatch.from_arrays(
                    [part["id"], _lists(owner, len(part), pa.array(hashes.view(np.int64))),
                     _lists(owner, len(part), pa.array((at - words.first[owner]).astype(np.int32)))],
                    ["id", "marks", "at"])
    return extend


def _cut(window: int):
    """Remove the words under the windows that start at `starts`."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in chunks(batch["text"]):
                part = batch.slice(begin, end - begin)
                words = find_words(data, offsets, spaced_words(lower=False))
                shift = np.repeat(words.first, part["starts"].value_lengths().to_numpy(zero_copy_only=False))
                start = part["starts"].flatten().to_numpy(zero_copy_only=False) + shift
                edge = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(edge, start, 1)
                np.add.at(edge, start + window, -1)
                gone = np.cumsum(edge[:-1]) > 0
                removed = np.bincount(words.owner()[gone], minlength=len(part))
                sums = [hashlib.sha256(t).hexdigest() for t in kept_texts(words, np.ones(len(gone), bool))]
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(sums), pa.array(removed.astype(np.int64)),
                     pa.array(list(kept_texts(words, ~gone)), pa.binary()).cast(pa.string())],
                    ["id", "checksum", "n_removed", "kept"])
    return cut


def _shared(rows: DataFrame) -> DataFrame:
    """Per document, the marks that occur at two places or more in the corpus."""
    each = rows.select("id", F.explode("marks").alias("mark"))
    counts = each.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1")
    return each.join(counts, "mark").groupBy("id").agg(F.collect_set("mark").alias("shared"))


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          window: int = WINDOW) -> DataFrame:
    """Remove every word inside a run of `window` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or before it in the same
    document; runs are judged on the input, not on what is left. Words are
    separated by white space and compare exactly. Returns one row per input
    row: the id, `n_words`, `n_removed`, `kept` (the words left, joined by one
    space; null where nothing was removed) and `kept_sha256` (of those words
    in UTF-8, always given).

    Null and empty texts have no words. Rows that repeat an id are one
    document: a run that both hold at the same place is kept in both. Rows
    without an id lose nothing and take nothing from others. Other columns are
    not read.

    Exact copies are found by checksum and lose all their words without a
    search; only the copy with the smallest id takes part in it.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    if window < 2:
        raise ValueError("a repeated span has at least two words")
    length = max(1, window // 4)
    surveyed = stored(texts.mapInArrow(_survey(window, length), "id long, n_words long, checksum string, marks array<long>"))
    long = surveyed.where((F.col("n_words") >= window) & F.col("id").isNotNull())
    copies = long.groupBy("checksum").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    copies = stored(copies.where("first_id <> last_id").select("checksum", "first_id"))
    level = (long.join(copies, "checksum", "left").where("first_id is null or first_id = id").select("id", "marks"))
    alive = None
    while length < window:
        alive = stored(texts.join(_shared(level), "id") if alive is None else
                       alive.select("id", "text").join(_shared(level), "id"))
        before, length = length, min(2 * length, window)
        level = stored(alive.mapInArrow(_extend(window, before, length), "id long, marks array<long>, at array<int>"))
    windows = level.select("id", F.explode(F.arrays_zip("marks", "at")).alias("w")).select("id", "w.marks", "w.at")
    first = (windows.groupBy("marks").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("marks", "first"))
    again = (windows.join(first, "marks").where(F.struct("id", "at") > F.col("first"))
             .groupBy("id").agg(F.collect_set("at").alias("starts")))
    cut = (alive.select("id", "text").join(again, "id")
           .mapInArrow(_cut(window), "id long, checksum string, n_removed long, kept string")
           .withColumn("kept_sha256", F.sha2("kept", 256)).dropDuplicates(["id", "checksum"]))
    copied = F.col("id") > F.col("first_id")
    return (surveyed.select("id", "n_words", "checksum").join(copies, "checksum", "left").join(cut, ["id", "checksum"], "left")
            .select(F.col("id").alias(id_col), "n_words",
                    F.when(copied, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
                    F.when(copied, "").otherwise(F.col("kept")).alias("kept"),
                    F.when(copied, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "checksum")).alias("kept_sha256")))
