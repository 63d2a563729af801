"""Files taken one by one: each changes what it touches, and the end equals a load of everything."""

import tempfile

from builders import deliveries
from cubewright.operators import cubes, gaps, warehouse
from cubewright.operators.deliveries import current_deliveries
from cubewright.streaming.cube_stream import CubeStream

HEAD = "freq,unit,sex,geo\\TIME_PERIOD|2008|2009|2010"
# name: dataset, slice, release and arrival day, lines; figures made up
FILES = {
    "imm_A": ("imm", "A", 0, 0, [HEAD, "A,NR,T,AT|10 |: |30 ", "A,NR,T,BE|5 |6 |7 "]),
    "imm_B": ("imm", "B", 0, 1, [HEAD, "A,NR,T,BG|1 |1 |1 ", "A,NR,T,AT|10 |: |31 "]),
    "imm_A_r2": ("imm", "A", 5, 2, [HEAD, "A,NR,T,AT|11 |12 |31 "]),
    "imm_A_r1": ("imm", "A", 3, 3, [HEAD, "A,NR,T,AT|99 |99 |99 "]),
    "emi_A": ("emi", "A", 0, 4, [HEAD, "A,NR,T,BG|4 |4 |4 "]),
    "emi_B": ("emi", "B", 0, 5, [HEAD, "A,NR,T,AT|4 |4 |4 "]),
    "emi_B_r2": ("emi", "B", 9, 6, []),
}


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_each_file_changes_what_it_touches(spark):
    d = deliveries(spark, FILES, declared={"emi_A": 3})
    stream = CubeStream(spark, tempfile.mkdtemp(prefix="run-stream-", dir="/tmp"), d.files, d.specs, d.geo)
    touched = {}
    for name in list(FILES)[:-1]:
        lines = d.lines.where(d.lines["file_name"] == name)
        old = {r.attempt for r in stream._read("panel").select("attempt").distinct().collect()}
        assert stream.take(lines)
        touched[name] = {r.geo for r in stream._read("panel").collect() if r.attempt not in old}
        seen = d.files.where(d.files["file_name"].isin(list(touched)))
        known = d.lines.join(seen.select("file_name"), "file_name", "left_semi")
        want = gaps.interpolate_gaps(cubes.observations(cubes.headline_cells(known, seen, d.specs, d.geo)))
        assert _rows(stream.panel()) == _rows(want)
        assert not stream.take(lines)  # replayed after a restart
    # An old release that comes late and an incomplete file touch nothing.
    assert touched == {"imm_A": {"AT", "BE"}, "imm_B": {"BG", "AT"}, "imm_A_r2": {"AT", "BE"}, "imm_A_r1": set(),
                       "emi_A": set(), "emi_B": {"AT"}}
    net = {(r.entity_id, r.time_id): (r.inflow, r.outflow, r.net) for r in stream.net().collect()}
    # The slices disagree on the first two years of entity 1, which the third year fills.
    assert net == {(e, t): row for e, row in ((1, (31, 4, 27)), (3, (1, 0, 1))) for t in (1, 2, 3)}
    stream.finish()  # the last file has no lines, and says so
    assert _rows(stream.audit()) == _rows(current_deliveries(d.lines, d.files))
    assert not [r for r in stream.panel().collect() if r.dataset == "emi"]


def test_unfinished_batches_are_not_seen(spark):
    d = deliveries(spark, FILES)
    stream = CubeStream(spark, tempfile.mkdtemp(prefix="run-stream-", dir="/tmp"), d.files, d.specs, d.geo, ("panel",))
    lines = d.lines.where("file_name = 'imm_A'")
    add = stream._add

    def stop(name, rows, attempt):
        if name == "files":
            raise RuntimeError("stopped")
        add(name, rows, attempt)

    stream._add = stop
    try:
        stream.take(lines)
    except RuntimeError:
        pass
    assert stream.panel().count() == 0
    stream._add = add
    assert stream.take(lines) and stream.panel().count() == 6


def test_one_batch_of_files_equals_one_after_another(spark):
    d = deliveries(spark, FILES)
    single, together = (CubeStream(spark, tempfile.mkdtemp(prefix="run-stream-", dir="/tmp"), d.files, d.specs, d.geo) for _ in "ab")
    for name in FILES:
        single.take(d.lines.where(d.lines["file_name"] == name), d.files.where(d.files["file_name"] == name))
    names = list(FILES)
    for part in (names[:2], names[2:]):
        together.take(d.lines.where(d.lines["file_name"].isin(part)), d.files.where(d.files["file_name"].isin(part)))
    for table in ("files", "cells", "panel", "net"):
        assert _rows(together._read(table).drop("attempt")) == _rows(single._read(table).drop("attempt"))


def test_entities_are_numbered_once_for_all_batches(spark, monkeypatch):
    d = deliveries(spark, FILES)
    stream = CubeStream(spark, tempfile.mkdtemp(prefix="run-stream-", dir="/tmp"), d.files, d.specs, d.geo)
    calls, dim_entity = [], warehouse.dim_entity
    monkeypatch.setattr(warehouse, "dim_entity", lambda geo: calls.append(geo) or dim_entity(geo))
    for name in ("imm_A", "emi_B"):
        assert stream.take(d.lines.where(d.lines["file_name"] == name))
    assert len(calls) == 1 and stream.net().count() == 6
