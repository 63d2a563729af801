"""Find benchmark passages inside training documents by winnowed word fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubewright.llm.words import (HashSet, Words, chunks, find_words, inside, letter_digit_words, run_hashes,
                                  run_hashes_at, spans, winnow)

WINDOW = 13
GRAM = 5
BLOCK_BYTES = 16 << 20
FOUND = "n_words long, n_hit long, hits array<int>, items array<string>"


class ItemIndex:
    """Fingerprints and windows of a block of benchmark items."""

    def __init__(self, ids: list, texts: list[str | None]):
        self.ids = np.array([None if i is None else str(i) for i in ids], object)
        marks, windows, at = [], {}, 0
        for _, _, data, offsets in chunks(pa.array(texts, pa.large_string())):
            words = find_words(data, offsets, letter_digit_words())
            for first, count in zip(words.first, words.counts):
                own = words.hashes[first:first + count]
                if count >= WINDOW:
                    marks.append(winnow(own, WINDOW, GRAM))
                if count:
                    length = min(int(count), WINDOW)
                    windows.setdefault(length, []).append((run_hashes(own, length), at))
                at += 1
        self.marks = HashSet(np.concatenate(marks) if marks else np.zeros(0, np.uint64))
        self.windows = {}
        for length, found in windows.items():
            hashes = np.concatenate([h for h, _ in found])
            items = np.repeat([i for _, i in found], [len(h) for h, _ in found])
            order = np.argsort(hashes, kind="stable")
            known, first, count = np.unique(hashes[order], return_index=True, return_counts=True)
            self.windows[length] = HashSet(known), items[order], first, count

    def occurrences(self, words: Words) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Places where windows of items occur: (word positions, window length, item numbers)."""
        for length, (known, items, first, count) in self.windows.items():
            n = len(words.hashes) - length + 1
            if n <= 0:
                continue
            whole = inside(words.first, words.counts, length, n)
            if length == WINDOW:
                at = self._shared(winnow(words.hashes, WINDOW, GRAM))
                at = at[whole[at]]
                hashes = run_hashes_at(words.hashes, at, length)
            else:
                at = np.flatnonzero(whole)
                hashes = run_hashes(words.hashes, length)[at]
            hit, place = known.find(hashes)
            yield np.repeat(at[hit], count[place]), length, items[spans(first[place], count[place])]

    def _shared(self, marks: np.ndarray) -> np.ndarray:
        """Positions of windows whose fingerprint some item has, looking each run of equal ones up once."""
        fresh = np.flatnonzero(np.append(True, marks[1:] != marks[:-1]))
        found, _ = self.marks.find(marks[fresh])
        ends = np.append(fresh[1:], len(marks))
        return spans(fresh[found], ends[found] - fresh[found])


def _search(words: Words, index: ItemIndex, hits: pa.ListArray | None, items: pa.ListArray | None) -> list[pa.Array]:
    """Columns n_words, n_hit, hits (disjoint word ranges, flattened) and items of a stretch of texts."""
    n_texts, size = len(words.counts), len(words.hashes)
    edge = np.zeros(size + 1, np.int32)
    owners, names = [np.zeros(0, np.int64)], [np.zeros(0, object)]
    owner = words.owner()
    for at, length, numbers in index.occurrences(words):
        np.add.at(edge, at, 1)
        np.add.at(edge, at + length, -1)
        pair = np.unique(owner[at] * len(index.ids) + numbers)
        owners.append(pair // len(index.ids))
        names.append(index.ids[pair % len(index.ids)])
    if hits is not None:
        known = hits.flatten().to_numpy(zero_copy_only=False).reshape(-1, 2)
        shift = np.repeat(words.first, hits.value_lengths().to_numpy(zero_copy_only=False) // 2)
        np.add.at(edge, known[:, 0] + shift, 1)
        np.add.at(edge, known[:, 1] + shift, -1)
        owners.append(np.repeat(np.arange(n_texts), items.value_lengths().to_numpy(zero_copy_only=False)))
        names.append(np.array(items.flatten().to_pylist(), object))
    covered = np.cumsum(edge[:size]) > 0
    begins, ends = covered.copy(), covered.copy()
    begins[1:] &= ~covered[:-1] | (owner[1:] != owner[:-1])
    ends[:-1] &= ~covered[1:] | (owner[1:] != owner[:-1])
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    shift = words.first[owner[begins]]
    ranges = np.column_stack([begins - shift, ends + 1 - shift]).astype(np.int32).ravel()
    per_text = np.bincount(owner[begins], minlength=n_texts) * 2
    owners, names = np.concatenate(owners), np.concatenate(names)
    named = np.array([x is not None for x in names], bool)
    owners, names = owners[named], names[named]
    order = np.argsort(owners, kind="stable")
    return [pa.array(words.counts.astype(np.int64)), pa.array(np.bincount(owner[covered], minlength=n_texts)), _lists(per_text, pa.array(ranges)),
            _lists(np.bincount(owners, minlength=n_texts), pa.array(names[order], pa.string()))]


def _lists(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32)), values)


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, block_bytes: int) -> Iterator[DataFrame]:
    """The items in blocks of about `block_bytes` of text, so that each one may be broadcast."""
    size = benchmark.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n = size // block_bytes + 1
    for k in range(n):
        yield benchmark.select(item_col, text_col).where(F.pmod(F.xxhash64(text_col), F.lit(n)) == k)


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       **options) -> DataFrame:
    """Measure how much of every document occurs in benchmark items.

    Words are runs of letters, digits and non-ASCII characters, A-Z
    lower-cased. Every 13 consecutive words of an item are a window; an item
    of 1 to 12 words is one window. Returns one row per input row: the id,
    `n_words`, `n_hit` (words inside any occurrence of a window), `n_items`
    (distinct item ids with an occurring window), `items_sha256` (of those
    ids, sorted as strings and joined by commas) and `contaminated` (at least
    one word is hit, and at least one in `one_in`, 20 unless given).

    Windows are found through the smallest five-word hash inside them, which
    equal windows share, and then compared in full. The items are broadcast in
    blocks of bounded size; documents are never shuffled, and each further
    block adds one pass. Null and empty texts have no words and are clean.
    Items without an id count as hits, but not as items. Other columns are not
    read.
    """
    found = _searched(docs.select(F.struct(id_col).alias("row"), F.col(text_col).alias("text")), benchmark, **options)
    return found.select(
        f"row.{id_col}", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), "contaminated")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The rows that `find_contamination` would call clean, with all their columns; each row is judged by itself."""
    found = _searched(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")), benchmark, **options)
    return found.where("not contaminated").select("row.*")


def _searched(rows: DataFrame, benchmark: DataFrame, item_col: str = "item_id", item_text_col: str = "text",
              one_in: int = 20, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    context, row_type = rows.sparkSession.sparkContext, rows.schema["row"].dataType.simpleString()
    blocks = list(_blocks(benchmark, item_col, item_text_col, block_bytes))
    for k, block in enumerate(blocks, 1):
        items = block.collect()
        index = context.broadcast(([r[0] for r in items], [r[1] for r in items]))
        text = "text string, " if k < len(blocks) else ""
        rows = rows.mapInArrow(_pass(index, bool(text)), f"row {row_type}, {text}{FOUND}")
    return (rows.withColumn("items", F.array_distinct("items"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))))


def _pass(index, with_text: bool):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = ItemIndex(*index.value)
        for batch in batches:
            later = "hits" in batch.schema.names
            for start, stop, data, offsets in chunks(batch["text"]):
                part = batch.slice(start, stop - start)
                words = find_words(data, offsets, letter_digit_words())
                found = _search(words, items, *(part["hits"], part["items"]) if later else (None, None))
                carried = {"row": part["row"]} | ({"text": part["text"]} if with_text else {})
                yield pa.RecordBatch.from_arrays([*carried.values(), *found],
                                                 [*carried, "n_words", "n_hit", "hits", "items"])
    return search
