"""Pack tokenized documents into training sequences of fixed length.

Documents are cut only where they exceed a sequence. The pieces are dealt
into groups of bounded size, and each group is packed by a grouping genetic
algorithm that runs on several islands: separate Spark tasks that evolve
packings from different seeds and pass their best one on to the next island.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cubewright.llm.storage import stored

CAPACITY = 2048
GROUP_PIECES = 4096
ISLANDS = 3
ROUNDS = 2
MAX_TASKS = 4000
CACHED_WORDS = 500_000


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# -- tokens -----------------------------------------------------------------

class WordTokenizer:
    """Token ids of texts as little-endian 32-bit integers, encoding each distinct word once.

    Meant for vocabularies that drop white space before they split words: the
    ids of a text are then those of its words in order. A text that holds a
    special token is encoded whole.
    """

    MARK = "\x01"  # stands between words that are encoded together

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.cores: dict[str, bytes] = {}
        self.tails = {t: self._ids(t) for t in ("", ".", ",")}
        self.plain = self._plain(json.loads(definition))
        self.mark = self.tokenizer.encode(self.MARK, add_special_tokens=False).ids

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _plain(self, definition: dict):
        """A faster tokenizer for lower-case words of letters alone, where tokens show that they end a word."""
        from tokenizers import Tokenizer
        suffix = definition["model"].get("end_of_word_suffix")
        if not suffix:
            return None
        definition["normalizer"] = None
        definition["pre_tokenizer"] = {"type": "Sequence", "pretokenizers": [
            {"type": "WhitespaceSplit"},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False}]}
        vocabulary = definition["model"]["vocab"]
        self.closing = np.zeros(max(vocabulary.values()) + len(self.special) + 1, bool)
        self.closing[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        return Tokenizer.from_str(json.dumps(definition))

    def _learn_plain(self, words: list[str]) -> list[str]:
        """Learn words that are letters, up to a last comma or full stop; returns the others."""
        if self.plain is None:
            return words
        found, others = [], []
        for word in words:
            core = word[:-1] if word[-1:] in (".", ",") else word
            low = core.lower()
            if low.isalpha() and (low.isascii() or max(low) < "\u0130"):  # beyond, lower case depends on rules
                found.append((word, low, word[len(core):]))
            else:
                others.append(word)
        fresh = list({low for _, low, _ in found}.difference(self.cores))
        for begin in range(0, len(fresh), 2000):
            part = fresh[begin:begin + 2000]
            ids = np.array(self.plain.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, "<u4")
            data, at = ids.tobytes(), 0
            for low, end in zip(part, ((np.flatnonzero(self.closing[ids]) + 1) * 4).tolist(), strict=True):
                self.cores[low] = data[at:end]
                at = end
        self.known.update((word, self.cores[low] + self.tails[tail]) for word, low, tail in found)
        return others

    def _learn(self, words: list[str]) -> None:
        together = self.tokenizer.encode_batch_fast([f" {self.MARK} ".join(words)], add_special_tokens=False)[0]
        ids = np.array(together.ids, "<u4")
        ends = np.flatnonzero(ids == self.mark[0])
        if len(self.mark) > 1 or len(ends) != len(words) - 1:  # some word holds the mark itself
            self.known.update((w, self._ids(w)) for w in words)
            return
        data, begin = ids.tobytes(), 0
        for word, end in zip(words, [*(ends * 4).tolist(), len(data)]):
            self.known[word] = data[begin:end]
            begin = end + 4

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > CACHED_WORDS:
            self.known, self.cores = {}, {}
        fresh = self._learn_plain(list(set().union(*split).difference(self.known)))
        for begin in range(0, len(fresh), 2000):
            self._learn(fresh[begin:begin + 2000])
        for text, words in zip(texts, split):
            whole = any(s in text for s in self.special)
            yield self._ids(text) if whole else b"".join(map(self.known.__getitem__, words))


def cut_pieces(docs: DataFrame, tokenizer: str, id_col: str, text_col: str, capacity: int) -> DataFrame:
    """Token counts and checksums of every document's pieces; the id 0 ends each document."""
    with open(tokenizer, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordTokenizer(definition.value).encode
        for batch in batches:
            for begin in range(0, len(batch), 200):
                part = batch.slice(begin, 200)
                rows = []
                for doc, ids in zip(part["id"].to_pylist(), encode([t or "" for t in part["text"].to_pylist()])):
                    ids += b"\0\0\0\0"
                    for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                        piece = ids[at:at + 4 * capacity]
                        rows.append((doc, k, at // 4, len(piece) // 4, zlib.crc32(piece)))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    names = ["id", "piece", "start", "length", "ids_crc32"]
    types = [pa.int64() if rows.schema["id"].dataType.simpleString() == "bigint" else None,
             pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return rows.mapInArrow(cut, f"id {rows.schema['id'].dataType.simpleString()}, piece int, start long, "
                                "length long, ids_crc32 long")


# -- genetic packing of one group ---------------------------------------------

def best_fit(sizes: list[int], items: list[int], rooms: list[int], bins: np.ndarray, capacity: int) -> None:
    """Place `items` one by one in the bin they fill best, opening new bins as needed.

    `rooms` holds the free space of every bin and `bins` the bin of every
    item; both are updated. Free spaces are kept as bits of one integer, so
    the tightest bin is the lowest set bit at or above the item's size.
    """
    by_room: dict[int, list[int]] = {}
    free = 0
    for b, room in enumerate(rooms):
        if room:
            by_room.setdefault(room, []).append(b)
            free |= 1 << room
    for i in items:
        size = sizes[i]
        fits = free >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            at = by_room[room]
            b = at.pop()
            if not at:
                free ^= 1 << room
        else:
            b, room = len(rooms), capacity
            rooms.append(capacity)
        room -= size
        rooms[b] = room
        bins[i] = b
        if room:
            at = by_room.setdefault(room, [])
            at.append(b)
            free |= 1 << room


def crossover(sizes: list[int], base: np.ndarray, other: np.ndarray, capacity: int,
              rng: np.random.Generator) -> np.ndarray:
    """Inject well-filled bins of `other` whole into `base` and best-fit the documents this displaces.

    Bins of `base` that share a document with an injected bin are dissolved,
    so no document appears twice.
    """
    weights = np.asarray(sizes)
    fill = np.bincount(other, weights)
    good = np.flatnonzero(fill >= np.quantile(fill, 0.5))
    injected = np.isin(other, good[rng.random(len(good)) < rng.uniform(0.1, 0.5)])
    dissolved = np.isin(base, np.unique(base[injected]))
    child = np.where(injected, other + len(base), base)
    displaced = np.flatnonzero(dissolved & ~injected)
    settled = ~dissolved | injected
    _, child[settled] = np.unique(child[settled], return_inverse=True)
    rooms = (capacity - np.bincount(child[settled], weights[settled])).astype(int).tolist()
    best_fit(sizes, displaced.tolist(), rooms, child, capacity)
    return child


def quality(sizes: np.ndarray, bins: np.ndarray) -> tuple[int, float]:
    """Fewer bins are better; among equals, unevenly filled ones, which leave larger gaps to use."""
    fill = np.bincount(bins, sizes)
    return len(fill), -float((fill ** 2).sum())


def evolve(sizes: list[int], seeds: list[np.ndarray], capacity: int, seed: int, population: int = 6,
           generations: int = 8) -> np.ndarray:
    """Improve packings of `sizes` (in falling order) by crossover, until one meets the lower bound.

    Without `seeds`, the first packings take the documents in random order. With
    them, the rest of the population takes the documents in nearly falling order, which
    packs well by itself.
    """
    weights, rng = np.asarray(sizes), np.random.default_rng(seed)
    bound = max(-(-int(weights.sum()) // capacity), int((weights * 2 > capacity).sum()))
    people = [np.asarray(s) for s in seeds]
    while len(people) < population and not any(p.max() + 1 <= bound for p in people):
        noise = 0.1 * (len(people) > len(seeds))
        order = np.argsort(-weights * rng.uniform(1 - noise, 1, len(sizes)), kind="stable") if seeds else rng.permutation(len(sizes))
        bins = np.zeros(len(sizes), np.int64)
        best_fit(sizes, order.tolist(), [], bins, capacity)
        people.append(bins)
    people.sort(key=lambda p: quality(weights, p))
    for _ in range(generations):
        if people[0].max() + 1 <= bound:
            break
        children = [crossover(sizes, people[a], people[b], capacity, rng)
                    for a, b in (rng.choice(population, 2, replace=False) for _ in range(population))]
        people = sorted([*people, *children], key=lambda p: quality(weights, p))[:population]
    return people[0]


def _evolve_islands(capacity: int, round_number: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            packed = []
            for row in frame.itertuples(index=False):
                seeds = [s for s in (row.bins, row.visitor) if s is not None]
                packed.append(evolve(row.sizes.tolist(), seeds, capacity, row.island * 1000 + round_number))
            yield frame[["group_id", "island", "sizes"]].assign(bins=packed, visitor=None)
    return run


# -- the whole table ------------------------------------------------------------

def pack_documents(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Pack all documents into sequences of at most `capacity` tokens.

    Every document's token ids are followed by the id 0; a null text counts as
    empty and is that id alone. Only documents longer than a sequence are cut,
    into full pieces and a rest. Returns one row per piece: the id, `piece`
    (from 0), `start` (the document's ids before it), `length`, `ids_crc32`
    (of the ids as little-endian 32-bit integers), `sequence_id` and `offset`
    (its place there; sequences have no gaps). Repeated rows and null ids are
    packed like any others, and other columns are not read.

    Pieces are dealt evenly into groups of about `group_pieces`, whatever
    their ids or sizes, and each group is packed by `evolve` on its islands.
    """
    pieces = stored(cut_pieces(docs, tokenizer or default_tokenizer(), id_col, text_col, capacity)
                    .withColumn("slot", F.xxhash64(F.monotonically_increasing_id())))
    n_groups = pieces.count() // group_pieces + 1
    grouped = pieces.withColumn("group_id", F.pmod("slot", F.lit(n_groups)))
    order = Window.partitionBy("group_id").orderBy(F.desc("length"), "slot")
    islands = (grouped.groupBy("group_id")
               .agg(F.sort_array(F.collect_list(F.col("length").cast("int")), asc=False).alias("sizes"))
               .select("group_id", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), "sizes",
                       F.lit(None).cast("array<int>").alias("bins"), F.lit(None).cast("array<int>").alias("visitor")))
    schema = "group_id long, island int, sizes array<int>, bins array<int>, visitor array<int>"
    ring = Window.partitionBy("group_id").orderBy("island")
    whole = ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tasks = min(n_groups * ISLANDS, MAX_TASKS)  # a stated number keeps the islands in tasks of their own
    for k in range(ROUNDS):
        islands = (islands.repartition(tasks, "group_id", "island").mapInPandas(_evolve_islands(capacity, k), schema)
                   .withColumn("visitor", F.coalesce(F.lag("bins").over(ring), F.last("bins").over(whole))))
    best = islands.groupBy("group_id").agg(F.min_by("bins", F.struct(F.array_max("bins"), "island")).alias("bins"))
    placed = best.select("group_id", F.posexplode("bins").alias("place", "bin"))
    inside = Window.partitionBy("group_id", "bin").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return (grouped.withColumn("place", F.row_number().over(order) - 1).join(placed, ["group_id", "place"])
            .select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32",
                    (F.col("group_id") * (1 << 32) + F.col("bin")).alias("sequence_id"),
                    F.coalesce(F.sum("length").over(inside), F.lit(0)).alias("offset")))
