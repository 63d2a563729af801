"""Corpus operators against plain restatements, on small made-up texts with odd rows among them."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest

from cubewright.llm import (components, contamination, language_model, line_quality, near_text, near_vectors, packing,
                            repeated_spans, site_lines, toxicity, url_rules)

DOCS = "doc_id long, text string, source string, row string, hits string, score string"


def _docs(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "s", "x", None, "y") for i, t in texts], DOCS)


def _words(rng, n, size=400):
    return [f"w{rng.randrange(size)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [_words(rng, n) for n in (60, 90, 250, 33, 21, 5)]
    out = [" ".join(w) for w in base]
    out += [out[0], out[2], "  " + out[1].replace(" ", "\n ") + "\t"]
    for w in (base[2], base[1]):
        for _ in range(6):
            copy = list(w)
            copy[rng.randrange(len(copy))] = "changed"
            out.append(" ".join(copy))
    out.append(" ".join(base[0][:30] + base[2][40:90] + ["same"] * 45))
    out += ["", "   ", None, "one", "One", "é ß Ünïcode " * 12]
    out.append(" ".join(_words(rng, 30_000, 10**6)))
    return list(enumerate(out, 1))


def _split(text, lower=False):
    text = text or ""
    return re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text) if lower else text)


def _reach(ids, links):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3)]
    found = components.components(spark.createDataFrame(links, "a long, b long"))
    want = _reach({x for p in links for x in p if x}, [p for p in links if None not in p])
    assert {r.node: r.component for r in found.collect()} == want


def test_near_duplicates_equal_full_comparison(spark, texts, monkeypatch):
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := _split(t, True)) else set() for i, t in texts}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = _reach(sets, links)
    for cluster in (2000, 4):  # 4: clusters beyond the limit are compared along the sorted orders
        monkeypatch.setattr(near_text, "CLUSTER", cluster)
        got = {r.doc_id: r for r in near_text.near_duplicates(_docs(spark, texts)).collect()}
        assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
            i: (len(sets[i]), want[i], want[i] == i) for i in sets}
    kept = near_text.drop_near_duplicates(_docs(spark, [*texts, (None, "one")]))
    assert kept.columns == [c.split()[0] for c in DOCS.split(", ")]
    assert kept.count() == len(set(want.values())) + 1


@pytest.mark.parametrize("window", [20, 6])
def test_repeated_spans_equal_plain_search(spark, texts, window):
    seen, want = set(), {}
    for i, text in texts:
        words = _split(text)
        gone = [False] * len(words)
        for k in range(len(words) - window + 1):
            run = tuple(words[k:k + window])
            if run in seen:
                gone[k:k + window] = [True] * window
            seen.add(run)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        want[i] = len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest()
    rows = repeated_spans.remove_repeated_spans(_docs(spark, texts), window=window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == want


def test_contamination_equals_plain_search_in_one_or_more_blocks(spark, texts):
    items = [(1, texts[2][1][30:400]), (2, texts[0][1]), (10, "w1"), (11, None), (None, texts[1][1]), (2, texts[0][1]), (12, "É ß")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = {}
    for i, text in texts:
        words, ids, hit = split(text), set(), set()
        for item, t in items:
            own = split(t)
            size = min(13, len(own))
            runs = {tuple(own[k:k + size]) for k in range(len(own) - size + 1)} if own else set()
            for k in range(len(words) - size + 1) if runs else ():
                if tuple(words[k:k + size]) in runs:
                    hit.update(range(k, k + size))
                    ids |= {str(item)} if item else set()
        want[i] = (len(words), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(),
                   bool(hit) and 20 * len(hit) >= len(words))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (1 << 20, 600):
        rows = contamination.find_contamination(_docs(spark, texts), benchmark, block_bytes=size).collect()
        assert {r.doc_id: tuple(r)[1:] for r in rows} == want
    clean = contamination.drop_contaminated(_docs(spark, texts), benchmark)
    assert {r.doc_id for r in clean.collect()} == {i for i, w in want.items() if not w[-1]}


def test_packing_keeps_every_token(spark, texts):
    from tokenizers import Tokenizer
    odd = [*texts, (None, "it's <|endoftext|> 12!"), (1, texts[0][1])]
    rows = packing.pack_documents(_docs(spark, odd), group_pieces=16).toPandas()
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    ids = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for _, t in odd]
    want = sorted((k, len(x[k * 2048:(k + 1) * 2048]), zlib.crc32(x[k * 2048:(k + 1) * 2048].tobytes()))
                  for x in ids for k in range(-(-len(x) // 2048)))
    assert sorted(zip(rows.piece, rows.length, rows.ids_crc32)) == want
    rows = rows.sort_values(["sequence_id", "offset"])
    filled = rows.groupby("sequence_id").length
    assert (filled.cumsum() - rows.length == rows.offset).all() and filled.sum().max() <= 2048


def test_crossover_keeps_each_document_once():
    rng = np.random.default_rng(1)
    sizes = sorted(rng.integers(1, 900, 300).tolist(), reverse=True)
    parents = []
    for _ in range(2):
        bins = np.zeros(300, np.int64)
        packing.best_fit(sizes, rng.permutation(300).tolist(), [], bins, 1000)
        parents.append(bins)
    child = packing.crossover(sizes, *parents, 1000, rng)
    assert len(child) == 300 and np.bincount(child, sizes).max() <= 1000 and np.bincount(child).min() > 0


def test_crossover_improves_random_packings():
    rng = np.random.default_rng(2)
    sizes = sorted(np.minimum(rng.lognormal(5.5, 1, 1500).astype(int) + 1, 2048).tolist(), reverse=True)

    def packed(order):
        bins = np.zeros(len(sizes), np.int64)
        packing.best_fit(sizes, order, [], bins, 2048)
        return bins.max() + 1

    first = [packing.evolve(sizes, [], 2048, k) for k in range(2)]
    best = packing.evolve(sizes, first, 2048, 9)
    assert all(b.max() + 1 < min(packed(rng.permutation(len(sizes)).tolist()) for _ in range(12)) for b in first)
    assert -(-sum(sizes) // 2048) <= best.max() + 1 <= packed(range(len(sizes))) and np.bincount(best, sizes).max() <= 2048


def test_near_vectors_equal_full_comparison(spark):
    rng = np.random.default_rng(4)
    centre = rng.normal(size=(12, 16))
    rows = [(k, (centre[k % 12] + rng.normal(scale=0.09 * (k % 5), size=16)).tolist(), k % 3) for k in range(240)]
    rows += [(300, rows[0][1], 0), (301, rows[0][1], 0), (302, [0.0] * 16, 0), (303, None, 0), (304, rows[0][1], None),
             (305, [float("nan")] * 16, 0), (306, [1.0], 0), (307, [None] * 16, 0)]
    links = []
    for a, x, la in rows:
        for b, y, lb in rows:
            if a < b and la == lb and la is not None and x and y and len(x) == len(y) and None not in x + y:
                x_, y_ = np.array(x, np.float32).astype(float), np.array(y, np.float32).astype(float)
                if np.linalg.norm(x_) * np.linalg.norm(y_) > 0 and x_ @ y_ / np.linalg.norm(x_) / np.linalg.norm(y_) >= 0.98:
                    links.append((a, b))
    want = _reach([r[0] for r in rows], links)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = near_vectors.near_vectors(table).collect()
    assert len(links) > 100
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {
        i: (sum(i in p for p in links), c, c == i) for i, c in want.items()}


def test_near_vectors_of_a_large_noisy_group_equal_full_comparison(spark):
    rng = np.random.default_rng(6)
    group = rng.normal(size=64) + rng.normal(scale=0.13, size=(600, 64))
    vectors = np.vstack([group, rng.normal(size=(600, 64))]).astype(np.float32).astype(float)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.98).sum(1) - 1
    table = spark.createDataFrame([(k, v.tolist(), 0) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r.n_links for r in near_vectors.near_vectors(table).collect()}
    assert want.sum() > 10_000 and got == dict(enumerate(want))


def test_language_model_is_a_distribution_and_learns(spark, texts):
    rows = language_model.score_texts(_docs(spark, texts)).toPandas().set_index("doc_id")
    tokens = {i: [*_split(t, True), None] for i, t in texts}
    seen = [w for i, ws in tokens.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in ws]
    count, distinct = {w: seen.count(w) for w in set(tokens[1]) | set(tokens[3])}, len(set(seen))
    for i in (1, 3):
        want = sum(np.log10((count[w] + 0.5) / (len(seen) + 0.5 * (distinct + 1))) for w in tokens[i])
        assert rows.base_score[i] == pytest.approx(want) and rows.n_known[i] == sum(count[w] > 0 for w in tokens[i])
    assert (rows.score < 0).all() and rows.score[7] / rows.n_tokens[7] > -6
    runs = (np.array([[0x6161], [0x6261], [0x6262]]) // 256 * 256 + np.arange(256)).ravel().astype(np.uint64)
    runs = np.unique(runs)
    customers = np.zeros(len(runs))
    customers[[3, 70, 300]] = 5, 90, 40
    _, chance = language_model.Restaurants(runs, customers, 0, 1).seat(1 / 256, 1)
    assert np.bincount((runs >> np.uint64(8)).astype(int), chance)[[0x61, 0x62]] == pytest.approx(1)


def test_language_model_keeps_rare_contexts_of_a_large_corpus(spark):
    rng = np.random.default_rng(5)
    common = ["".join(rng.choice(list("abcdefgh "), 100_000)) for _ in range(20)]
    docs = [*enumerate([*common, *["qzxjkvw"] * 15], 1), (38, "qzxjkvw"), (39, "qzxjkwv")]  # the last two are held out
    rows = language_model.score_texts(_docs(spark, docs)).toPandas().set_index("doc_id")
    assert rows.score[38] > -3 > rows.score[39]


def test_classifiers_on_held_out_rows(spark):
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(600):
        toxic, good = i % 3 == 0, i % 4 != 0
        lines = [_words(rng, 9) for _ in range(5)]
        if toxic:
            lines[2][4] = rng.choice(["insultone", "insulttwo"])  # made-up insults
        text = "\n".join(" ".join(w) + "." for w in lines)
        rows.append((i, text if good else text.upper().replace(" ", "!! ")))
        labels.append((i, int(good), int(toxic)))
    docs, labels = _docs(spark, [*rows, (None, None), (9000, "")]), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    held = [i for i in range(600) if zlib.crc32(str(i).encode()) % 3 == 1]
    toxic = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).collect()}
    good = {r.doc_id: r for r in line_quality.score_quality(docs, line_quality.train_quality(docs, labels)).collect()}
    assert len(toxic) == len(good) == 602 and all(0 <= r.score <= 1 for r in [*toxic.values(), *good.values()])
    assert np.mean([toxic[i].predicted == (i % 3 == 0) for i in held]) > 0.95
    assert np.mean([good[i].predicted == (i % 4 != 0) for i in held]) > 0.95
    none = labels.where("false")
    assert toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, none)).first().score == 0.5
    assert line_quality.score_quality(docs, line_quality.train_quality(docs, none)).first().score == 0.5


def test_site_lines(spark):
    page = lambda k: f"Menu \nown text {k}\n\nfooter"
    rows = [(k, page(k), "a", "", "", "") for k in range(20)] + [(50 + k, "copied\npage", "a", "", "", "") for k in range(9)]
    rows += [(80, "footer", "a", "", "", ""), (81, "footer", "b", "", "", ""), (82, None, None, "", "", ""), (83, "", "a", "", "", "")]
    out = site_lines.drop_frequent_lines(spark.createDataFrame(rows, DOCS), count_col="n_dropped").collect()
    got = {r.doc_id: (r.text, r.n_dropped) for r in out}
    assert got[3] == ("own text 3\n", 2) and got[50] == ("copied\npage", 0)
    assert got[80] == got[81] == ("footer", 0) and got[82] == (None, 0) and got[83] == ("", 0) and len(out) == len(rows)


def test_url_rules(spark):
    urls = ["https://A.Example.org/es/x?q", "http://example.org/en/12", "http://example.org/en/2#a", "http://x.com/de/", "//no",
            None, "http://example.org", "http://notorg/", "http://x.com/fr/1"]
    rows = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    assert [(r.rule, r.verdict) for r in rows] == [
        ("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"), ("com/de/", "block"), (None, "allow"),
        (None, "allow"), (None, "allow"), (None, "allow"), ("com/fr/", "allow")]
    assert (rows[0].host, rows[0].path, rows[4].host, rows[5].path) == ("a.example.org", "/es/x", "", "")


def test_empty_tables(spark):
    docs, labels = _docs(spark, []), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    results = [near_text.near_duplicates(docs), repeated_spans.remove_repeated_spans(docs), packing.pack_documents(docs),
               contamination.find_contamination(docs, items), language_model.score_texts(docs), site_lines.drop_frequent_lines(docs),
               toxicity.drop_toxic(docs, toxicity.train_toxicity(docs, labels)),
               line_quality.score_quality(docs, line_quality.train_quality(docs, labels)),
               url_rules.judge_urls(spark.createDataFrame([], "page_id long, url string")),
               near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))]
    assert [r.count() for r in results] == [0] * len(results)
