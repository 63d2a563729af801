"""Score texts with a hierarchical Pitman-Yor language model over the letters of their words.

Each context of up to six preceding bytes is a restaurant whose customers are
the bytes that follow it; every new table sends a customer on to the restaurant
of the context without its oldest byte. Every context of the training texts has
a restaurant, however rare it is, so the model grows with the corpus. It is a
Spark table: contexts that end in the same `SHARED` + 1 bytes are seated in one
task, and only the restaurants of shorter contexts, whose number the alphabet
bounds, are seated in one place. Words never seen in training are spelled out
like all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubewright.llm.sampling import held_out
from cubewright.llm.storage import stored
from cubewright.llm.words import HashSet, Words, chunks, find_words, mix, spaced_words

ORDER = 6                 # bytes of context
SHARED = 2                # bytes of the contexts that are seated in one place
RUNS = 200_000            # distinct byte runs that one task seats, about
TALLY = 1 << 20           # distinct words or byte runs that a task counts before it passes them on
FREQUENT = 1 << 22        # words with at least this share of all tokens are broadcast, the others joined
FREQUENT_RUNS = 1 << 23   # the same for byte runs
END = 10                  # closes every text; words hold no line breaks
DISCOUNT = (0.1, 0.2, 0.3, 0.4, 0.5, 0.5, 0.5)
STRENGTH = 1.0
CHAINS, BURN_IN, SAMPLES = 2, 2, 3
END_WORD = np.uint64(0x1F83D9ABFB41BD6B)
FOLDS = 5


# -- counting -------------------------------------------------------------------

def spell(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The texts as bytes, words joined by one space, each text behind `ORDER` end marks and before one.

    Returns the bytes and the positions of those to predict, text after text.
    """
    n_texts, owner = len(words.counts), words.owner()
    later = np.append(False, owner[1:] == owner[:-1])[:len(owner)]
    sizes = np.bincount(owner, words.end - words.start + later, n_texts).astype(np.int64)
    edge = np.zeros(len(words.data) + 1, np.int8)
    edge[words.end] -= 1
    np.add.at(edge, words.start - later, 1)
    kept = words.data[np.cumsum(edge[:-1], dtype=np.int8) > 0]
    out = np.full(len(kept) + n_texts * (ORDER + 1), END, np.uint8)
    at = np.arange(len(kept)) + np.repeat(np.arange(n_texts) * (ORDER + 1) + ORDER, sizes)
    out[at] = kept
    to_predict = np.ones(len(out), bool)
    begin = np.cumsum(sizes + ORDER + 1) - sizes - ORDER - 1
    for k in range(ORDER):
        to_predict[begin + k] = False
    return out, np.flatnonzero(to_predict)


def byte_runs(letters: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Each byte to predict and the `ORDER` before it as one integer, the byte itself lowest."""
    run = np.zeros(len(at), np.uint64)
    for back in range(ORDER, -1, -1):
        run = (run << np.uint64(8)) | letters[at - back]
    return run


def _tally(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    if counts is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (kind 0) and of byte runs of `ORDER` + 1 (kind 1), summed over the partition.

    Runs of held-out texts are listed too, but count zero times.
    """
    parts: list[list] = [[], []]

    def merged(kind: int, last: bool) -> Iterator[pa.RecordBatch]:
        """Merge tallies once the new ones outgrow the merged one, and pass on what grows beyond `TALLY`."""
        sizes = [len(keys) for keys, _ in parts[kind]]
        if len(sizes) > 1 and (last or sum(sizes[1:]) > max(sizes[0], TALLY // 4)):
            parts[kind] = [_tally(*(np.concatenate(c) for c in zip(*parts[kind])))]
        if sizes and (last or len(parts[kind]) == 1 and len(parts[kind][0][0]) > TALLY):
            keys, counts = parts[kind].pop()
            for at in range(0, len(keys), 1 << 16):
                some = keys[at:at + (1 << 16)].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), kind, np.int32)), pa.array(some),
                                                  pa.array(counts[at:at + (1 << 16)])], ["kind", "key", "n"])

    for batch in batches:
        held_out = batch["held_out"].to_numpy(zero_copy_only=False)
        for begin, end, data, offsets in chunks(batch["text"]):
            words, apart = find_words(data, offsets, spaced_words(lower=True)), held_out[begin:end]
            letters, at = spell(words)
            closing = letters[at] == END
            unseen = apart[np.cumsum(closing) - closing]
            runs = byte_runs(letters, at)
            parts[1].append(_tally(runs[~unseen]))
            keys = np.unique(runs[unseen])
            parts[1].append((keys, np.zeros(len(keys), np.int64)))
            parts[0].append(_tally(np.append(words.hashes[~apart[words.owner()]], np.full((~apart).sum(), END_WORD))))
            for kind in (0, 1):
                yield from merged(kind, False)
    for kind in (0, 1):
        yield from merged(kind, True)


# -- seating ---------------------------------------------------------------------

def _last(runs: np.ndarray, size: int) -> np.ndarray:
    return runs & np.uint64((1 << 8 * size) - 1)


class Restaurants:
    """Restaurants of the contexts of `shortest` to `longest` bytes in which the given runs of bytes begin.

    A row is a context and one dish, written as the bytes of both; `customers`
    came for the dishes of the longest contexts. Dishes without customers are
    on the menu as well, so that they have a probability.
    """

    def __init__(self, runs: np.ndarray, customers: np.ndarray, shortest: int, longest: int):
        self.depths, self.rows, self.parent = range(shortest, longest + 1), [runs], [np.zeros(0, np.int64)]
        for depth in range(longest, shortest, -1):
            rows, self.parent[0] = np.unique(_last(self.rows[0], depth), return_inverse=True)
            self.rows.insert(0, rows)
            self.parent.insert(0, np.zeros(0, np.int64))
        self.place = [np.unique(rows >> np.uint64(8), return_inverse=True)[1] for rows in self.rows]
        self.customers = customers.astype(float)

    def seat(self, base: np.ndarray | float, seed: int | list[int], samples: int = SAMPLES) -> tuple[np.ndarray, np.ndarray]:
        """Sample seatings by Gibbs sweeps, given the probabilities `base` above the shortest contexts' rows.

        Returns the tables of the shortest contexts' rows after the last sweep
        and the average predictive probabilities of the longest contexts' rows.
        """
        rng = np.random.default_rng(seed)
        levels = range(len(self.rows))
        tables, seated, above = ([np.zeros(len(rows)) for rows in self.rows] for _ in range(3))
        average = np.zeros(len(self.rows[-1]))
        above[0] += base
        for k in levels[1:]:
            above[k] = above[k - 1][self.parent[k]]
        for sweep in range(BURN_IN + samples):
            came = self.customers
            for k in reversed(levels):
                seated[k] = came
                tables[k] = _seat(came, tables[k], above[k], self.place[k], DISCOUNT[self.depths[k]], rng)
                if k:
                    came = np.bincount(self.parent[k], tables[k], len(self.rows[k - 1]))
            for k in levels:
                d, place = DISCOUNT[self.depths[k]], self.place[k]
                total, used = np.bincount(place, seated[k]), np.bincount(place, tables[k])
                predictive = (seated[k] - d * tables[k] + (STRENGTH + d * used)[place] * above[k]) / (STRENGTH + total)[place]
                if k < levels[-1]:
                    above[k + 1] = predictive[self.parent[k + 1]]
            if sweep >= BURN_IN:
                average += predictive / samples
        return tables[0], average


def _seat(customers: np.ndarray, tables: np.ndarray, above: np.ndarray, place: np.ndarray, d: float,
          rng: np.random.Generator) -> np.ndarray:
    """Seat each dish's customers anew, given the tables of the other dishes; returns tables per dish.

    The first customer of a dish opens a table. Later ones open another with
    the Chinese-restaurant probability, drawn for stretches that grow with the
    number already seated, over which that probability hardly changes.
    """
    others = np.bincount(place, tables)[place] - tables
    used, seated = np.minimum(customers, 1.0), 1.0
    active = np.flatnonzero(customers > 1)
    while len(active):
        step = max(1.0, seated // 6)
        fresh = (STRENGTH + d * (others[active] + used[active])) * above[active]
        chance = fresh / (fresh + seated - d * used[active])
        if step == 1:
            used[active] += rng.random(len(active)) < chance
        else:
            used[active] += rng.binomial(np.minimum(step, customers[active] - seated).astype(np.int64), chance)
        seated += step
        active = active[customers[active] > seated]
    return used


def _letters(runs: DataFrame) -> DataFrame:
    """The log10 probability of each byte run's last byte after the others, with the run's count.

    The shortest contexts are seated first with one customer per longer context
    and dish, then again with the tables that the longer contexts sent.
    """
    spark = runs.sparkSession
    menu = (runs.groupBy(F.col("key").bitwiseAND((1 << 8 * (SHARED + 2)) - 1).alias("key")).agg(F.sum("n").alias("n"))
            .groupBy(F.col("key").bitwiseAND((1 << 8 * (SHARED + 1)) - 1).alias("key"))
            .agg(F.sum((F.col("n") > 0).cast("long")).alias("n")).orderBy("key").toArrow())
    rows = menu["key"].to_numpy().astype(np.uint64)

    def seat_short(customers: list[np.ndarray]):
        return spark.sparkContext.broadcast((rows, [
            Restaurants(rows, came, 0, SHARED).seat(1 / 256, chain)[1] for chain, came in enumerate(customers)]))

    def seat_long(short, samples: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = [(b["key"].to_numpy(), b["n"].to_numpy()) for b in batches if len(b)]
            if not parts:
                return
            keys, counts = (np.concatenate(c) for c in zip(*parts))
            order = np.argsort(keys)
            keys, counts = keys[order].astype(np.uint64), counts[order]
            tree, (known, bases) = Restaurants(keys, counts, SHARED + 1, ORDER), short.value
            up = np.searchsorted(known, _last(tree.rows[0], SHARED + 1))
            seats = [tree.seat(base[up], [chain, int(keys[0])], samples) for chain, base in enumerate(bases)]
            if samples:
                chance = np.log10(sum(p for _, p in seats) / len(seats))
                yield pa.RecordBatch.from_pydict({"key": mix(keys).view(np.int64), "n": counts, "log10": chance})
            else:
                for chain, (tables, _) in enumerate(seats):
                    sent = np.bincount(up, tables, len(known)).astype(np.int64)
                    at = np.flatnonzero(sent)
                    yield pa.RecordBatch.from_pydict({"chain": np.full(len(at), chain), "row": at, "n": sent[at]})
        return run

    dealt = runs.repartition(runs.count() // RUNS + 1, F.shiftright("key", 8).bitwiseAND((1 << 8 * (SHARED + 1)) - 1))
    first = seat_short([menu["n"].to_numpy()] * CHAINS)
    sent = dealt.mapInArrow(seat_long(first, 0), "chain long, row long, n long").groupBy("chain", "row").agg(F.sum("n").alias("n")).toArrow()
    customers = np.zeros((CHAINS, len(rows)))
    customers[sent["chain"].to_numpy(), sent["row"].to_numpy()] = sent["n"].to_numpy()
    return stored(dealt.mapInArrow(seat_long(seat_short(list(customers)), SAMPLES), "key long, n long, log10 double"))


# -- scoring ----------------------------------------------------------------------

class Lookup:
    """Places of many evenly spread 64-bit keys in a sorted array of them, found through their leading bits."""

    def __init__(self, keys: np.ndarray):
        sizes = np.bincount((keys >> np.uint64(42)).astype(np.int64), minlength=1 << 22)
        self.first = (np.cumsum(sizes) - sizes).astype(np.int32)
        self.keys = np.append(keys, np.uint64(2**64 - 1))

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each value its place and whether it is there."""
        place = self.first[(values >> np.uint64(42)).astype(np.int64)]
        behind = np.flatnonzero(self.keys[place] < values)
        while len(behind):
            place[behind] += 1
            behind = behind[self.keys[place[behind]] < values[behind]]
        return place, (self.keys[place] == values) & (place < len(self.keys) - 1)


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on all documents outside the held-out fold and score every text.

    Tokens are words between white space, A-Z lower-cased, and one end per
    text. Returns one row per input row: the id, `held_out`, `n_tokens`,
    `n_known` (tokens seen in training), `train_tokens`, `base_score` (log10
    probability under smoothed token frequencies), `score` (under the model)
    and `perplexity` (per token, of the model).

    Null texts count as empty and have only their end. Rows without an id are
    trained on; repeated rows count each time. Other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), held_out(id_col, FOLDS).alias("held_out"))
    counts = stored(texts.select("text", "held_out").mapInArrow(_count, "kind int, key long, n long")
                    .groupBy("kind", "key").agg(F.sum("n").alias("n")))
    words = counts.where("kind = 0").select(F.col("key").alias("word"), "n")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    scale = float(np.log10(tokens + 0.5 * (distinct + 1)))
    often = words.where((F.col("n") >= tokens / FREQUENT) & (F.col("n") > 1)).toPandas()
    often = often.sort_values("word", key=lambda w: w.to_numpy().view(np.uint64))
    letters = _letters(counts.where("kind = 1").select("key", "n"))
    common = F.col("n") >= (letters.agg(F.sum("n")).first()[0] or 0) / FREQUENT_RUNS
    runs = letters.where(common).select("key", F.col("log10").cast("float")).toArrow()
    keys = runs["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    shared = spark.sparkContext.broadcast((keys[order], runs["log10"].to_numpy()[order],
                                           often["word"].to_numpy().view(np.uint64), often["n"].to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, log10, known, seen = shared.value
        runs, log10, known, logs = Lookup(runs), np.append(log10, np.float32(0)), HashSet(known), np.log10(seen + 0.5) - scale
        for batch in batches:
            for begin, end, data, offsets in chunks(batch["text"]):
                part = batch.slice(begin, end - begin)
                found = find_words(data, offsets, spaced_words(lower=True))
                owner = np.append(found.owner(), np.arange(len(part)))
                hashes = np.append(found.hashes, np.full(len(part), END_WORD))
                at, place = known.find(hashes)
                rare = np.ones(len(hashes), bool)
                rare[at] = False
                spelled, to_predict = spell(found)
                ends = np.flatnonzero(spelled[to_predict] == END)
                codes = mix(byte_runs(spelled, to_predict))
                row, there = runs.find(codes)
                score = np.add.reduceat(np.where(there, log10[row], 0).astype(float), np.append(0, ends[:-1] + 1))
                apart = np.flatnonzero(~there)
                to_join = np.append(hashes[rare], codes[apart])
                whose = np.append(owner[rare], np.searchsorted(ends, apart))
                borders = np.append(0, np.cumsum(np.bincount(whose, minlength=len(part)))).astype(np.int32)
                to_join = to_join[np.argsort(whose, kind="stable")]
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["held_out"], pa.array(found.counts + 1),
                     pa.array(np.bincount(owner[at], minlength=len(part))),
                     pa.array(np.bincount(owner[at], logs[place], len(part)).astype(float)), pa.array(score),
                     pa.ListArray.from_arrays(pa.array(borders), pa.array(to_join.view(np.int64)))],
                    ["id", "held_out", "n_tokens", "often", "often_score", "often_letters", "rare"])

    kind = texts.schema["id"].dataType.simpleString()
    scored = stored(texts.mapInArrow(score, f"id {kind}, held_out boolean, n_tokens long, often long, "
                                            "often_score double, often_letters double, rare array<long>")
                    .withColumn("row", F.monotonically_increasing_id()))
    rare = words.select("word", "n", F.lit(None).cast("double").alias("log10")).unionByName(
        letters.where(~common).select(F.col("key").alias("word"), F.lit(None).cast("long").alias("n"), "log10"))
    base = F.when(F.col("log10").isNull(), F.log10(F.coalesce("n", F.lit(0)) + 0.5) - scale)
    rest = (scored.select("row", F.explode("rare").alias("word")).join(rare, "word", "left").groupBy("row")
            .agg(F.count("n").alias("known"), F.sum(base).alias("rest_score"), F.sum("log10").alias("rest_letters")))
    return (scored.drop("rare").join(rest, "row", "left")
            .select(F.col("id").alias(id_col), "held_out", "n_tokens",
                    (F.col("often") + F.coalesce("known", F.lit(0))).alias("n_known"),
                    F.lit(tokens).cast("long").alias("train_tokens"),
                    (F.col("often_score") + F.coalesce("rest_score", F.lit(0.0))).alias("base_score"),
                    (F.col("often_letters") + F.coalesce("rest_letters", F.lit(0.0))).alias("score"))
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))))
