"""Property tests: gap filling against a brute-force version, and order independence."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cubewright.operators import cubes, gaps

SCHEMA = "dataset string, measure string, geo string, period int, value double, flag string"


def brute_fill(values):
    known = [i for i, v in enumerate(values) if v is not None]
    out = []
    for p, v in enumerate(values):
        if v is not None:
            out.append(v)
            continue
        before = [i for i in known if i < p]
        after = [i for i in known if i > p]
        if before and after:
            i, j = before[-1], after[0]
            a, b = values[i], values[j]
            out.append(a + (b - a) * (p - i) / (j - i))
        elif before:
            out.append(values[before[-1]])
        elif after:
            out.append(values[after[0]])
        else:
            out.append(None)
    return out


series = st.lists(st.one_of(st.none(), st.integers(-1000, 1000).map(float)), min_size=1, max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(series, min_size=1, max_size=4), st.randoms(use_true_random=False))
def test_interpolation_matches_brute_force(spark, batch, rnd):
    rows = []
    for s, values in enumerate(batch):
        years = sorted(rnd.sample(range(2000, 2030), len(values)))
        rows += [("d", "m", f"G{s}", y, v, None) for y, v in zip(years, values)]
    rnd.shuffle(rows)
    got = {}
    for r in gaps.interpolate_gaps(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect():
        got.setdefault(r.geo, []).append((r.period, r.filled, r.is_imputed))
    for s, values in enumerate(batch):
        ordered = sorted(got[f"G{s}"])
        want = brute_fill(values)
        assert [f for _, f, _ in ordered] == want
        assert [imp for _, _, imp in ordered] == [v is None for v in values]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(2008, 2010),
                          st.one_of(st.none(), st.sampled_from([1.0, 2.0])),
                          st.one_of(st.none(), st.sampled_from(["p", "e"])), st.sampled_from(["f1", "f2", "f3"])),
                min_size=1, max_size=25), st.randoms(use_true_random=False))
def test_observations_do_not_depend_on_order(spark, cells, rnd):
    schema = "file_name string, line_no int, dataset string, measure string, geo string, period int, value double, flag string"
    rows = [(f, i, "d", "m", g, p, v, fl) for i, (g, p, v, fl, f) in enumerate(cells)]
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    a = sorted(map(tuple, cubes.observations(spark.createDataFrame(rows, schema)).collect()), key=repr)
    b = sorted(map(tuple, cubes.observations(spark.createDataFrame(shuffled, schema).repartition(4)).collect()), key=repr)
    assert a == b
    keys = [(r[2], r[3]) for r in a]
    assert len(keys) == len(set(keys))
    for r in a:
        versions = {(v, fl) for g, p, v, fl, _ in cells if (g, p) == (r[2], r[3])}
        assert r[6] == (len(versions) > 1)
