"""Worked cases: parsing, filtering, filling, rounding, keys and the two net definitions."""

import datetime as dt

from pyspark.sql import functions as F

from builders import deliveries
from cubewright.operators import cubes, deliveries as dl, forecast, gaps, star, warehouse
from cubewright.plans.build import WarehouseBuild

INFLOW = [
    "freq,unit,geo\\TIME_PERIOD|2007 |2008 |2009 |2010 |2011 |2012",
    "A,NR,AT|99 |: |10 p|: c|15 |",
    "A,NR,BE|1 |10 |: |11 |12d|12 be",
    "A,NR,BG|: |: |: |: |: |:",
    "A,PC,AT|1 |1 |1 |1 |1 |1",
    "A,NR,NO|1 |1 |1 |1 |1 |1",
]


def _filled(spark, files):
    d = deliveries(spark, files)
    cells = cubes.headline_cells(d.lines, d.files, d.specs, d.geo, 2008, 2012)
    return d, gaps.interpolate_gaps(cubes.observations(cells))


def test_parse_filter_fill_round(spark):
    d, filled = _filled(spark, {"imm_1.tsv.gz": ("imm", "S1", 0, 0, INFLOW)})
    rows = {(r.geo, r.period): r for r in filled.collect()}
    assert len(rows) == 15
    at = [rows[("AT", p)] for p in range(2008, 2013)]
    assert [r.value for r in at] == [None, 10.0, None, 15.0, None]
    assert [r.filled for r in at] == [10.0, 10.0, 12.5, 15.0, 15.0]
    assert [r.flag for r in at] == [None, "p", "c", None, None]
    assert [r.is_imputed for r in at] == [True, False, True, False, True]
    be = [rows[("BE", p)] for p in range(2008, 2013)]
    assert [r.filled for r in be] == [10.0, 10.5, 11.0, 11.5, 12.0]
    assert be[4].flag == "be"
    assert all(rows[("BG", p)].filled is None and rows[("BG", p)].is_imputed for p in range(2008, 2013))
    entity = warehouse.dim_entity(d.geo)
    fact = warehouse.fact_flow(filled, d.specs, entity, warehouse.dim_time(spark, 2008, 2012))
    amounts = {(r.entity_id, r.time_id): r.amount for r in fact.collect()}
    # AT is entity 1: 12.5 rounds to 12 (halves to even)
    assert [amounts[(1, t)] for t in range(1, 6)] == [10, 10, 12, 15, 15]
    assert [amounts[(2, t)] for t in range(1, 6)] == [10, 10, 11, 12, 12]
    ids = [r.id for r in fact.orderBy("id").collect()]
    assert ids == list(range(1, 16))


def test_uneven_periods_fill_by_position(spark):
    obs = spark.createDataFrame(
        [("d", "m", "G", 2008, 10.0, None), ("d", "m", "G", 2009, None, None), ("d", "m", "G", 2011, 40.0, None)],
        "dataset string, measure string, geo string, period int, value double, flag string")
    out = {r.period: r.filled for r in gaps.interpolate_gaps(obs).collect()}
    assert out == {2008: 10.0, 2009: 25.0, 2011: 40.0}


def test_conflicts_and_repeats(spark):
    a = ["freq,unit,sex,geo\\TIME_PERIOD|2008|2009", "A,NR,T,AT|1 |2 ", "A,NR,T,AT|1 |2 "]
    b = ["freq,unit,sex,geo\\TIME_PERIOD|2008|2009", "A,NR,T,AT|1 |3 p"]
    d = deliveries(spark, {"imm_a": ("imm", "S1", 0, 0, a), "imm_b": ("imm", "S2", 0, 0, b)})
    cells = cubes.headline_cells(d.lines, d.files, d.specs, d.geo, 2008, 2009)
    conf = cubes.cell_conflicts(cells).collect()
    assert [(r.period, r.n_cells, r.n_versions, r.files) for r in conf] == [(2009, 3, 2, ["imm_a", "imm_b"])]
    obs = {r.period: r for r in cubes.observations(cells).collect()}
    assert obs[2008].value == 1.0 and not obs[2008].is_conflict
    assert obs[2009].value is None and obs[2009].is_conflict


def test_redelivery_and_truncation(spark):
    head = "freq,unit,sex,geo\\TIME_PERIOD|2008"
    files = {
        "imm_S1": ("imm", "S1", 0, 10, [head, "A,NR,T,AT|5 "]),
        "imm_S1_r2": ("imm", "S1", 5, 1, [head, "A,NR,T,AT|7 "]),
        "imm_S2": ("imm", "S2", 0, 0, [head, "A,NR,T,BE|1 "]),
    }
    d = deliveries(spark, files, declared={"imm_S2": 5})
    status = {r.file_name: r.status for r in dl.current_deliveries(d.lines, d.files).collect()}
    assert status == {"imm_S1": "superseded", "imm_S1_r2": "current", "imm_S2": "incomplete"}
    late = dl.late_deliveries(d.files).collect()
    assert [(r.file_name, r.newer_file, r.delay_days) for r in late] == [("imm_S1", "imm_S1_r2", 10)]
    cells = cubes.headline_cells(d.lines, d.files, d.specs, d.geo, 2008, 2008).collect()
    assert [(c.geo, c.value) for c in cells] == [("AT", 7.0)]


def test_dimensions(spark):
    d = deliveries(spark, {})
    ent = warehouse.dim_entity(d.geo).orderBy("entity_id").collect()
    assert [(r.entity_id, r.code) for r in ent] == [(1, "AT"), (2, "BE"), (3, "BG")]
    assert ent[0].joined_on == dt.date(1995, 1, 1) and ent[2].joined_on is None
    src = {r.source_id: r.filter_text for r in warehouse.dim_source(d.specs).collect()}
    assert src[1] == "freq=A, unit=NR, sex=T"
    time = warehouse.dim_time(spark, 2008, 2026)
    assert [r.time_id for r in warehouse.extend_time_dim(time).orderBy("period").collect()] == [20, 21, 22]


def test_two_net_definitions(spark):
    flow = spark.createDataFrame(
        [(1, 1, 1, 1, 100), (2, 1, 1, 2, 40), (3, 2, 1, 1, None), (4, 2, 1, 2, 40), (5, 3, 1, 1, 100),
         (6, 4, 1, 1, None)],
        "id long, entity_id int, time_id int, type_id int, amount long").withColumn("source_id", F.col("type_id"))
    types = spark.createDataFrame([(1, "inflow", "migration flow"), (2, "outflow", "migration flow")],
                                  "type_id int, name string, category string")
    view = {r.entity_id: (r.inflow, r.outflow, r.net) for r in star.net_balance(flow, types).collect()}
    assert view == {1: (100, 40, 60), 2: (0, 40, -40), 3: (100, 0, 100), 4: (None, 0, None)}


def test_wide_panel_rates_and_presence(spark):
    flows = spark.createDataFrame(
        [("AT", 2008, "inflow", 3_000_000), ("AT", 2008, "outflow", None), ("BE", 2008, "inflow", 5)],
        "code string, period int, flow_type string, amount long")
    ind = spark.createDataFrame(
        [("AT", 2008, "population", 80_000_000.0), ("AT", 2008, "gdp", 1.0), ("AT", 2008, "unemployment", None),
         ("BE", 2008, "population", 0.0), ("BE", 2008, "gdp", 1.0), ("BE", 2008, "unemployment", 1.0)],
        "code string, period int, indicator string, value double")
    rows = star.wide_panel(flows, ind).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.entity == "AT" and r.inflow_per_1000 == 37.5 and r.net is None and r.outflow_per_1000 is None


def test_warehouse_build_checks_find_planted_violations(spark):
    head = "freq,unit,sex,geo\\TIME_PERIOD|2008|2009"
    files = {"imm_S1": ("imm", "S1", 0, 0, [head, "A,NR,T,AT|1 |2 "]),
             "une_S1": ("une", "S1", 0, 0, ["freq,geo\\TIME_PERIOD|2008|2009", "A,AT|: |: "])}
    b = WarehouseBuild(deliveries(spark, files), 2008, 2009, materialize_panel=False)
    checks = b.checks(b.tables(keep_raw=True))
    nulls = checks["null_violations"].collect()
    assert sorted((r.table_name, r.column_name) for r in nulls) == [("fact_indicator", "value")] * 2
    assert checks["key_violations"].isEmpty() and checks["orphan_facts"].isEmpty()
    assert checks["conform_violations"].isEmpty()


def test_line_defects_counts_each_kind(spark):
    head = "freq,unit,sex,geo\\TIME_PERIOD|2008|2009"
    lines = [head,
             "A,NR,T,AT|1 |2 ",        # clean
             "A,NR,T,AT|1 |2 ",        # repeated
             "A,NR,T,BE|1 ",           # short
             "A,NR,T,BE|1 |2 |3 ",     # long
             "A,NR,BG|1 |2 ",          # bad key
             "A,NR,T,BG|12d |: c",     # one junk cell
             ""]
    d = deliveries(spark, {"imm_S1": ("imm", "S1", 0, 0, lines),
                           "imm_S2": ("imm", "S2", 0, 0, ["A,NR,T,AT|1 |2 "])})
    from cubewright.operators import validation
    out = {r.file_name: r for r in validation.line_defects(d.lines, d.files).collect()}
    r = out["imm_S1"]
    assert (r.n_lines, r.n_empty, r.n_short, r.n_long, r.n_bad_key, r.n_repeated, r.n_junk) == (8, 1, 1, 1, 1, 1, 1)
    # imm_S2 holds a single line at line 0, which is read as its header
    assert out["imm_S2"].n_lines == 1


def test_line_defects_repeats_across_blocks(spark):
    from cubewright.operators import validation
    rows = [(i, "f", i, "same" if i in (4095, 4096) else f"t{i}") for i in range(4100)]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, text string")
    rep = validation.repeated_lines(lines).collect()
    assert [(r.file_name, r.line_no) for r in rep] == [("f", 4096)]


def test_revision_diff(spark):
    head = "freq,unit,sex,geo\\TIME_PERIOD|2008|2009"
    old = [head, "A,NR,T,AT|1 |2 ", "A,NR,T,BE|5 |6 p", "A,NR,T,XX|9 |9 "]
    new = [head, "A,NR,T,AT|1 |3 ", "A,NR,T,BE|5 |6 p", "A,NR,T,BG|7 |: "]
    d = deliveries(spark, {"imm_S1": ("imm", "S1", 0, 0, old), "imm_S1_r2": ("imm", "S1", 3, 3, new)})
    from cubewright.operators import validation
    out = {(r.series_key, r.period): (r.old_value, r.new_value, r.change)
           for r in validation.revision_diff(d.lines, d.files).collect()}
    assert out == {("A,NR,T,AT", 2009): (2.0, 3.0, "revised"),
                   ("A,NR,T,XX", 2008): (9.0, None, "removed"), ("A,NR,T,XX", 2009): (9.0, None, "removed"),
                   ("A,NR,T,BG", 2008): (None, 7.0, "added"), ("A,NR,T,BG", 2009): (None, None, "added")}


def test_indicators_round_half_cents_of_the_product(spark):
    head = "freq,geo\\TIME_PERIOD|2008|2009|2010"
    d = deliveries(spark, {"gdp_S": ("gdp", "S", 0, 0, [head, "A,AT|0.3 |: |5.05 "])})
    panel = gaps.interpolate(cubes.observations(cubes.headline_cells(d.lines, d.files, d.specs, d.geo)), gaps.SERIES)
    panel = panel.withColumn("is_imputed", panel["value"].isNull())
    fact = warehouse.fact_indicator(panel, d.specs, warehouse.dim_entity(d.geo), warehouse.dim_time(spark))
    # Halfway lies 2.675, a little less in binary; times 100 it is 267.5 exactly.
    assert [str(r.value) for r in fact.orderBy("time_id").collect()] == ["0.30", "2.68", "5.05"]


def test_lookups_default_to_the_first_entity_with_rows(spark):
    view = spark.createDataFrame([(4, 1, 5), (2, 1, 6), (2, 2, 7)], "entity_id int, time_id int, net long")
    assert sorted(r.net for r in star.net_balance_for_entity(view).collect()) == [6, 7]
    assert star.net_balance_for_entity(view, 1).count() == 0
    entity = spark.createDataFrame([(1, "AT"), (2, "BE"), (3, "BG")], "entity_id int, code string")
    types = spark.createDataFrame([(1, "inflow"), (2, "outflow")], "type_id int, name string")
    fact = spark.createDataFrame([(3, 18, 1, 1.0, "m"), (2, 19, 2, 2.0, "n"), (2, 19, 2, 3.0, "m"), (3, 18, 2, 4.0, "m")],
                                 "entity_id int, time_id int, type_id int, value double, method string")
    assert [tuple(r) for r in forecast.forecast_lookup(fact, entity, types).collect()] == [("BG", 2025, "m", 1.0)]
    assert [r.value for r in forecast.forecast_lookup(fact, entity, types, flow_type="outflow").collect()] == [3.0, 2.0]
    assert forecast.forecast_lookup(fact, entity, types, code="AT").count() == 0


def test_filter_worked_out_per_file_keeps_the_same_lines(spark):
    d = deliveries(spark, {"imm_1.tsv.gz": ("imm", "S1", 0, 0, INFLOW),
                           "gdp_1.tsv.gz": ("gdp", "S1", 0, 0, ["geo\\TIME_PERIOD|2008", "AT|5", "NO|6"])})
    kept = []
    for specs in (None, d.specs):
        lines = cubes.current_data_lines(d.lines, d.files, specs=specs)
        found = cubes.matching_lines(lines, d.specs)
        kept.append(sorted((r.file_name, r.line_no, r.measure, r.geo) for r in found.collect()))
    assert kept[0] == kept[1]
    assert [row[1:] for row in kept[1]] == [(1, "gdp", "AT"), (2, "gdp", "NO"), *[(i, "inflow", g) for i, g in ((1, "AT"), (2, "BE"), (3, "BG"), (5, "NO"))]]
