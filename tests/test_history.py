"""Past states of the panel against the panel built from the files known then."""

import os

from builders import deliveries, ts
from compare import assert_same, data_root
from cubewright.operators import cubes, history
from cubewright.plans import ingest

HEAD = "freq,unit,sex,geo\\TIME_PERIOD|2008|2009"
# name: dataset, slice, release and arrival day, lines; figures made up
FILES = {
    "a0": ("imm", "A", 0, 0, [HEAD, "A,NR,T,AT|1 |: p"]),
    "b0": ("imm", "B", 0, 1, [HEAD, "A,NR,T,AT|1 |: p", "A,NR,T,BE|5 |6 "]),   # repeats a cell
    "b1": ("imm", "B", 4, 2, [HEAD, "A,NR,T,AT|2 |: p"]),                      # disagrees, and drops BE
    "a1": ("imm", "A", 3, 3, [HEAD, "A,NR,T,AT|2 |3 "]),                       # agrees on 2008 again
    "a_old": ("imm", "A", 1, 4, [HEAD, "A,NR,T,AT|9 |9 "]),                    # an old release, late
    "b2": ("imm", "B", 5, 5, [HEAD, "A,NR,T,BE|5 |7 "]),                       # BE returns
    "b3": ("imm", "B", 6, 5, [HEAD, "A,NR,T,BE|5 |8 "]),                       # at once with the one before
    "cut": ("imm", "A", 9, 6, [HEAD, "A,NR,T,AT|0 |0 "]),                      # incomplete
}


def _known(rows, t):
    return sorted((tuple(r)[:7] for r in rows if r.known_from <= t and (r.known_to is None or r.known_to > t)), key=repr)


def _panel(d, t):
    files = d.files.where(d.files["received_at"] <= t)
    return sorted(map(tuple, cubes.observations(cubes.headline_cells(d.lines, files, d.specs, d.geo)).collect()), key=repr)


def test_spans_of_worked_case(spark):
    d = deliveries(spark, FILES, declared={"cut": 9})
    rows = history.panel_history(d.lines, d.files, d.specs, d.geo).collect()
    got = sorted((r.geo, r.period, r.known_from, r.known_to, r.value, r.flag, r.is_conflict) for r in rows)
    assert got == [
        ("AT", 2008, ts(0), ts(2), 1.0, None, False), ("AT", 2008, ts(2), ts(3), None, None, True), ("AT", 2008, ts(3), None, 2.0, None, False),
        ("AT", 2009, ts(0), ts(3), None, "p", False), ("AT", 2009, ts(3), ts(5), None, None, True), ("AT", 2009, ts(5), None, 3.0, None, False),
        ("BE", 2008, ts(1), ts(2), 5.0, None, False), ("BE", 2008, ts(5), None, 5.0, None, False),
        ("BE", 2009, ts(1), ts(2), 6.0, None, False), ("BE", 2009, ts(5), None, 8.0, None, False)]
    for day in (1, 2, 6):
        assert _known(rows, ts(day)) == _panel(d, ts(day))


def test_past_and_present_panels_of_the_tables(spark, sf001):
    rows = ingest.panel_history(spark, sf001).collect()
    d = ingest._inputs(spark, sf001)
    arrivals = sorted(r[0] for r in d.files.select("received_at").collect())
    for t in (arrivals[len(arrivals) // 2], arrivals[-1]):
        assert _known(rows, t) == _panel(d, t)
    assert len({tuple(r)[:1] + tuple(r)[2:4] + (r.known_from,) for r in rows}) == len(rows)


def test_currency_after_each_arrival(spark, sf001):
    for folder in (sf001, os.path.join(data_root(), "odd")):
        assert_same(ingest.slice_currency_timeline(spark, folder), folder, history.SLICE_CURRENCY_TIMELINE_SQL)
