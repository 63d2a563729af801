"""Text quality from a linear-chain conditional random field over the lines of a document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubewright.llm.sampling import labelled_sample
from cubewright.llm.words import chunks, find_words, mix, spaced_words

SAMPLE_ROWS = 8_000
# Byte classes counted per line: capitals, small letters, digits, sentence marks, other signs.
_CLASSES = np.zeros((5, 256), np.int32)
_CLASSES[0, 65:91] = _CLASSES[1, 97:123] = _CLASSES[2, 48:58] = 1
_CLASSES[3, [ord(c) for c in ".,;:'\"-"]] = 1
_CLASSES[4, 33:127] = 1
_CLASSES[4] -= _CLASSES[:4].sum(0)


@dataclass
class Lines:
    """Feature rows of the non-blank lines of consecutive texts; `size` is a line's length in bytes."""

    features: np.ndarray
    size: np.ndarray
    counts: np.ndarray


def read_lines(data: np.ndarray, offsets: np.ndarray) -> Lines:
    """Describe every line by its own signs and those of its neighbours; a text without any gets one empty line."""
    n_texts = len(offsets) - 1
    words = find_words(data, offsets, spaced_words(lower=False))
    owner = words.owner()
    breaks = np.cumsum(np.append(0, data == 10))
    n = len(words.hashes)
    fresh = np.ones(n, bool)
    fresh[1:] = (breaks[words.start[1:]] != breaks[words.start[:-1]]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(fresh)
    line_of = np.cumsum(fresh) - 1
    per_line = np.diff(np.append(first, n))
    last = first + per_line - 1
    begin, end = words.start[first], words.end[last]
    size = end - begin
    line_owner = owner[first]
    own = np.zeros((len(first), 13))
    for k in range(5):
        total = np.append(0, np.cumsum(_CLASSES[k][data]))
        own[:, k] = (total[end] - total[begin]) / np.maximum(size, 1)
    again = np.zeros(n)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & ~fresh[1:]
    keys = mix(words.hashes + line_of.astype(np.uint64))
    _, once = np.unique(keys, return_index=True)
    whole = np.add.reduceat(mix(words.hashes + (np.arange(n) - first[line_of]).astype(np.uint64)), first) if n else keys
    _, group, copies = np.unique(mix(whole + line_owner.astype(np.uint64)), return_inverse=True, return_counts=True)
    own[:, 5] = np.log1p(per_line) / 4
    own[:, 6] = np.minimum(size / np.maximum(per_line, 1) / 10, 3)
    own[:, 7] = np.bincount(line_of, again, len(first)) / np.maximum(per_line, 1)
    own[:, 8] = 1 - np.bincount(line_of[once], minlength=len(first)) / np.maximum(per_line, 1)
    own[:, 9] = copies[group] > 1 if n else 0
    own[:, 10] = own[:, 0] > 0.3
    own[:, 11] = own[:, 4] > 0.05
    own[:, 12] = np.isin(data[end - 1], [33, 46, 63]) if n else 0
    counts = np.bincount(line_owner, minlength=n_texts)
    empty = np.flatnonzero(counts == 0)
    if len(empty):
        at = np.append(0, np.cumsum(counts))[empty]
        own, size = np.insert(own, at, 0.0, axis=0), np.insert(size, at, 1)
        counts[empty] = 1
    start = np.append(0, np.cumsum(counts))
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[start[:-1]], after[start[1:] - 1] = 0, 0
    return Lines(np.hstack([np.ones((len(own), 1)), own, before, after]), size, counts)


def chain(unary: np.ndarray, links: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log-odds of a good line; `links` holds the 2x2 scores of neighbouring labels.

    The sums run over all texts at once, one line position after the other.
    """
    order = np.argsort(-counts, kind="stable")
    start, lengths = (np.cumsum(counts) - counts)[order], counts[order]
    alive = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), "right")
    forward, backward = unary.copy(), np.zeros_like(unary)
    for k in range(1, lengths[0]):
        at = start[:alive[k]] + k
        forward[at] += _pass_on(forward[at - 1], links)
    for k in range(lengths[0] - 1, 0, -1):
        at = start[:alive[k]] + k
        backward[at - 1] = _pass_on(unary[at] + backward[at], links.T)
    return forward, backward


def _pass_on(odds: np.ndarray, links: np.ndarray) -> np.ndarray:
    return np.logaddexp(links[0, 1], links[1, 1] + odds) - np.logaddexp(links[0, 0], links[1, 0] + odds)


@dataclass
class LineModel:
    weights: np.ndarray
    links: np.ndarray

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Share of each text's bytes that lie in good lines, by the lines' marginal probabilities."""
        lines = read_lines(data, offsets)
        forward, backward = chain(lines.features @ self.weights, self.links, lines.counts)
        good = 1 / (1 + np.exp(-np.clip(forward + backward, -500, 500)))
        start = np.cumsum(lines.counts) - lines.counts
        return np.add.reduceat(good * lines.size, start) / np.add.reduceat(lines.size, start)


def fit_crf(texts: pa.Array, labels: np.ndarray, steps: int = 150, rate: float = 0.1, ridge: float = 2.0) -> LineModel:
    """Maximise the penalised likelihood of the labels, each line carrying that of its text, by Adam."""
    found = [read_lines(data, offsets) for _, _, data, offsets in chunks(texts)]
    x = np.vstack([f.features for f in found])
    counts = np.concatenate([f.counts for f in found])
    mean, spread = x.mean(0), x.std(0) + 1e-6
    mean[0], spread[0] = 0, 1
    x = (x - mean) / spread
    y = np.repeat(labels, counts)
    share = np.repeat(1 / counts, counts)
    inner = np.ones(len(y), bool)
    inner[np.cumsum(counts) - counts] = False
    right = np.flatnonzero(inner)
    left = right - 1
    theta = np.zeros(x.shape[1] + 4)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        unary, links = x @ theta[:-4], theta[-4:].reshape(2, 2)
        forward, backward = chain(unary, links, counts)
        good = 1 / (1 + np.exp(-np.clip(forward + backward, -500, 500)))
        slope = np.empty_like(theta)
        slope[:-4] = x.T @ ((y - good) * share)
        ahead = unary[right] + backward[right]
        joint = np.stack([np.full(len(right), links[0, 0]), links[0, 1] + ahead,
                          links[1, 0] + forward[left], links[1, 1] + forward[left] + ahead])
        joint = np.exp(joint - joint.max(0))
        joint *= share[right] / joint.sum(0)
        both = np.stack([(1 - y[left]) * (1 - y[right]), (1 - y[left]) * y[right], y[left] * (1 - y[right]),
                         y[left] * y[right]]) * share[right]
        slope[-4:] = both.sum(1) - joint.sum(1)
        slope = (slope - ridge * theta) / len(labels)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        theta += rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    weights = theta[:-4] / spread
    weights[0] -= weights[1:] @ mean[1:]
    return LineModel(weights, theta[-4:].reshape(2, 2))


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> LineModel:
    """Fit the model in one task on at most `sample_rows` labelled documents; only its weights reach the driver.

    Without labels every line is as likely good as bad.
    """
    sample = labelled_sample(docs, labels, id_col, text_col, label_col, sample_rows)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        if len(table):
            model = fit_crf(table["text"], table["label"].to_numpy())
            yield pa.RecordBatch.from_pydict({"weights": [model.weights.tolist()],
                                              "links": [model.links.ravel().tolist()]})

    row = sample.mapInArrow(fit, "weights array<double>, links array<double>").first()
    if row is None:
        n_features = read_lines(np.zeros(0, np.uint8), np.zeros(2, np.int64)).features.shape[1]
        return LineModel(np.zeros(n_features), np.zeros((2, 2)))
    return LineModel(np.array(row.weights), np.array(row.links).reshape(2, 2))


def score_quality(docs: DataFrame, model: LineModel, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = 0.5) -> DataFrame:
    """Score every text: (id, score, predicted), one row per input row; 1 means good, from `threshold` on.

    A null text counts as an empty one, which is scored as one empty line.
    Repeated rows score alike, and other columns are not read.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, data, offsets in chunks(batch["text"]):
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(start, stop - start), pa.array(model.score(data, offsets))],
                    ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scored = rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
