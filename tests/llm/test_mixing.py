"""Source mixing against targets divided step by step, on made-up documents with odd rows among them."""

import math
import random
from collections import defaultdict

import pytest

from cubewright.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, key string"


def _targets(sizes):
    """Share out 150 % by weight, again and again, until no source is above twice its size."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(names)}
    full = set()
    while True:
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        above = {s for s in names if s not in full and weight[s] * rest / open_weight > 2 * sizes[s]}
        if not above:
            return {s: 2.0 * sizes[s] if s in full else weight[s] * rest / open_weight for s in names}
        full |= above


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(f"w{i}.{k}" for k in range(rng.randrange(40))), rng.choice(["a", "B", "é", "z", None, "a", "a"]))
            for i in range(600)]
    rows += [(600, " \n", "blank only"), (601, None, "blank only"), (602, "long " * 30_000, "long"), (603, "one\ttwo\x0bthree", "small"),
             (None, "no id", "z"), (7, rows[7][1], rows[7][2]), (605, "\n lead and end \n", "small")]
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


def test_sources_meet_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    want = _targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    # All documents of a source are taken before any is taken again, and at most one in part.
    for s in sizes:
        own = [r.taken / r.size for r in rows if r.source == s and r.size]
        assert max(own, default=0) - min(own, default=0) <= 1 and sum(x % 1 > 0 for x in own) <= 1
    assert sorted(map(repr, mixing.mix_sources(docs.repartition(5)).collect())) == sorted(map(repr, rows))


def test_heavier_documents_are_drawn_first(spark):
    docs = spark.createDataFrame([(i, "two words", "big" if i < 4000 else "small", "", "") for i in range(4400)], SCHEMA)
    quality = docs.selectExpr("doc_id", "if(doc_id % 2 = 0, 4.0, 1.0) as weight")
    rows = mixing.mix_sources(docs, quality, weights=(1,), share=0.5).where("source = 'big'").collect()
    even = sum(r.taken > 0 for r in rows if r.doc_id % 2 == 0)
    odd = sum(r.taken > 0 for r in rows if r.doc_id % 2)
    # With a share t of the draw past: 1 - exp(-4 t) of the heavy and 1 - exp(-t) of the light ones.
    t = -math.log(1 - odd / 2000)
    assert even / 2000 == pytest.approx(1 - math.exp(-4 * t), abs=0.05) and even > 1.3 * odd


def test_texts_hold_the_words_taken(docs):
    unique = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    mix = mixing.mix_sources(unique)
    taken = {r.doc_id: r.taken for r in mix.collect() if r.taken}
    originals = {r.doc_id: r.text for r in unique.collect()}
    found = defaultdict(list)
    for r in mixing.mixed_texts(unique, mix).collect():
        assert originals[r.doc_id].strip().startswith(r.text.strip())
        found[r.doc_id] += r.text.split()
    assert {i: len(w) for i, w in found.items()} == taken


def test_no_documents(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
