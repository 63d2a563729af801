"""Toxic-text filter: sparse logistic regression over word n-grams and skip-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubewright.llm.sampling import labelled_sample
from cubewright.llm.words import HashSet, Words, chunks, find_words, letter_digit_words, mix

SAMPLE_ROWS = 8_000
MIN_DOCS = 3
_PAIR, _SKIP = np.uint64(0x8CB92BA72F3D8DD7), np.uint64(0xA24BAED4963EE407)


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of single words, neighbouring pairs and pairs with one word between, with the text of each."""
    h, owner = words.hashes, words.owner()
    out, texts = [h], [owner]
    for gap, salt in ((1, _PAIR), (2, _SKIP)):
        same = owner[gap:] == owner[:-gap]
        out.append(mix(h[:-gap][same] * salt + h[gap:][same]))
        texts.append(owner[gap:][same])
    return np.concatenate(out), np.concatenate(texts)


@dataclass
class ToxicityModel:
    """Weights of the few features that the L1 penalty left, and the intercept."""

    hashes: np.ndarray
    weights: np.ndarray
    intercept: float

    def scorer(self):
        known = HashSet(self.hashes)
        weights = self.weights[np.argsort(self.hashes)]

        def score(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
            """Probability that each text is toxic; a feature counts once per text."""
            hashes, owner = features(find_words(data, offsets, letter_digit_words()))
            at, place = known.find(hashes)
            pairs = np.unique(owner[at] * max(1, len(weights)) + place)
            total = np.bincount(pairs // max(1, len(weights)), weights[pairs % max(1, len(weights))], len(offsets) - 1)
            return 1 / (1 + np.exp(-np.clip(total + self.intercept, -50, 50)))
        return score


def fit_ftrl(texts: pa.Array, labels: np.ndarray, alpha: float = 4.0, beta: float = 1.0, l1: float = 3.0,
             l2: float = 0.0, epochs: int = 4, seed: int = 7) -> ToxicityModel:
    """FTRL-proximal: per-coordinate learning rates, and weights of exactly zero below the L1 threshold."""
    hashes, owners = [], []
    for begin, _, data, offsets in chunks(texts):
        found, owner = features(find_words(data, offsets, letter_digit_words()))
        _, once = np.unique(mix(found + owner.astype(np.uint64) * _PAIR), return_index=True)
        once = once[np.argsort(owner[once], kind="stable")]
        hashes.append(found[once])
        owners.append((owner[once] + begin).astype(np.int32))
    hashes, owners = np.concatenate(hashes), np.concatenate(owners)
    names, column, count = _numbered(hashes)
    del hashes
    common = count[column] >= MIN_DOCS
    owners, column = owners[common], column[common]
    first = np.searchsorted(owners, np.arange(len(labels) + 1))
    z, n = np.zeros(len(names)), np.zeros(len(names))
    z0, n0 = 0.0, 0.0
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for row in order.permutation(len(labels)):
            at = column[first[row]:first[row + 1]]
            w = _weights(z[at], n[at], alpha, beta, l1, l2)
            w0 = -z0 * alpha / (beta + n0 ** 0.5)
            g = 1 / (1 + np.exp(-np.clip(w.sum() + w0, -30, 30))) - labels[row]
            grown = np.sqrt(n[at] + g * g)
            z[at] += g - (grown - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
            z0 += g - ((n0 + g * g) ** 0.5 - n0 ** 0.5) / alpha * w0
            n0 += g * g
    w = _weights(z, n, alpha, beta, l1, l2)
    kept = np.flatnonzero(w)
    return ToxicityModel(names[kept], w[kept], float(-z0 * alpha / (beta + n0 ** 0.5)))


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values in order, the number of each value among them, and how often each occurs.

    Needs half the memory of `numpy.unique`, which matters for tens of millions of features.
    """
    order = np.argsort(values)
    ordered = values[order]
    first = np.ones(len(values), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=first[1:])
    names = ordered[first]
    del ordered
    number = np.empty(len(values), np.int32)
    number[order] = np.cumsum(first, dtype=np.int32) - 1
    return names, number, np.diff(np.append(np.flatnonzero(first), len(values)))


def _weights(z, n, alpha, beta, l1, l2):
    return np.where(np.abs(z) > l1, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit the model in one task on at most `sample_rows` labelled documents; only its weights reach the driver.

    Without labels every text scores one half; with labels of one class the
    intercept alone carries the answer.
    """
    sample = labelled_sample(docs, labels, id_col, text_col, label_col, sample_rows)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        if len(table):
            model = fit_ftrl(table["text"], table["label"].to_numpy())
            yield pa.RecordBatch.from_pydict({"hashes": [model.hashes.tobytes()], "weights": [model.weights.tobytes()],
                                              "intercept": [model.intercept]})

    row = sample.mapInArrow(fit, "hashes binary, weights binary, intercept double").first()
    if row is None:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0)
    return ToxicityModel(np.frombuffer(row.hashes, np.uint64), np.frombuffer(row.weights), row.intercept)


def _scored(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace the column `text` beside `row` by its score."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score_texts = model.scorer()
        for batch in batches:
            for start, stop, data, offsets in chunks(batch["text"]):
                yield pa.RecordBatch.from_arrays(
                    [batch["row"].slice(start, stop - start), pa.array(score_texts(data, offsets))], ["row", "score"])

    return rows.mapInArrow(score, f"row {rows.schema['row'].dataType.simpleString()}, score double")


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
                   threshold: float = 0.7) -> DataFrame:
    """Score every text: (id, score, predicted), one row per input row; 1 from `threshold` on.

    A null text counts as an empty one. Repeated rows score alike, and other
    columns are not read.
    """
    scored = _scored(docs.select(F.struct(id_col).alias("row"), F.col(text_col).alias("text")), model)
    return scored.select(f"row.{id_col}", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """The rows that score below `threshold`, with all their columns."""
    scored = _scored(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")), model)
    return scored.where(F.col("score") < threshold).select("row.*")
