"""Jobs that write: load, resume, incremental load, analysis and forecast publishing.

Jobs keep their tables in a `TableStore` under a root folder. They validate
everything before a write, record each finished table write as progress, and
make a new state visible with one manifest commit, so a rerun or a restart
never duplicates rows and never exposes a partial table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubewright.operators import cluster, cubes, forecast as FC, integrity, stats, star, trends, warehouse
from cubewright.plans.build import WAREHOUSE_TABLES
from cubewright.plans.state import PanelState, merge
from cubewright.session import apply_job_conf, materialize, small_table, unique_name, work_root
from cubewright.sources.cube_text import read_delivered
from cubewright.sources.store import TableStore, fingerprint
from cubewright.sources.tables import Deliveries, read_deliveries, read_table

STATE_TABLES = ["audit", "cells", "filled"]
REPORT_TABLES = ["quarantine", "rejected"]
WRITES_SIDE_BY_SIDE = 4
RESULT_SCHEMA = "table_name string, row_count bigint, written boolean"


def default_root(spark: SparkSession, job: str) -> str:
    """A fresh store folder for one job run under the shared work folder."""
    return f"{work_root(spark)}/cubewright/{unique_name(job)}"


def input_fingerprint(d: Deliveries) -> str:
    """Identify an input by its file list (names, releases, declared counts, checksums),
    the reference tables and the number of delivered lines."""
    return fingerprint(d.files, d.specs, d.geo, d.lines.select(F.lit(1).alias("one")))


def warehouse_tables(spark: SparkSession, filled: DataFrame, d: Deliveries, keep_raw: bool = False,
                     first: int = 2008, last: int = 2024) -> dict[str, DataFrame]:
    entity = warehouse.dim_entity(d.geo)
    time = warehouse.dim_time(spark, first, last)
    return {
        "dim_entity": entity, "dim_time": time, "dim_flow_type": warehouse.dim_flow_type(d.specs),
        "dim_source": warehouse.dim_source(d.specs), "dim_indicator": warehouse.dim_indicator(d.specs),
        "fact_flow": warehouse.fact_flow(filled, d.specs, entity, time, keep_raw),
        "fact_indicator": warehouse.fact_indicator(filled, d.specs, entity, time, keep_raw),
    }


def _result(spark: SparkSession, rows: list[tuple[str, int, bool]]) -> DataFrame:
    return small_table(spark, RESULT_SCHEMA, [(n, int(c), bool(w)) for n, c, w in rows])


def _write_recorded(store: TableStore, fp: str, name: str, df: DataFrame, progress: dict,
                    count: bool = True, known: int | None = None):
    if name in progress:
        return progress[name]
    path = store.write_version(name, df, fp)
    n = known if known is not None else (store.spark.read.parquet(path).count() if count else -1)
    store.record(fp, name, path, n)
    progress[name] = (path, n)
    return progress[name]


def _finish(spark, store: TableStore, fp: str, d: Deliveries, state: PanelState,
            progress: dict) -> list[tuple[str, int, bool]]:
    """Write and commit the panel state, validate the warehouse, then write and commit its tables.

    The state (audit, cells, filled panel), the quarantine of conflicting
    cells and the rejected indicator rows, which have no value, are committed
    whatever the checks say, so later incremental loads read only new files.
    The seven warehouse tables are replaced only when every check is clean.
    """
    for name, df in (("audit", state.audit), ("cells", state.cells)):
        _write_recorded(store, fp, name, df, progress, count=False)
    cells = spark.read.parquet(progress["cells"][0])
    _write_recorded(store, fp, "filled", state.filled_from(cells), progress, count=False)
    state.release()
    filled = spark.read.parquet(progress["filled"][0])
    doubtful = filled.where("is_conflict").select("dataset", "geo", "period")
    _write_recorded(store, fp, "quarantine",
                    cubes.cell_conflicts(cells.join(doubtful, ["dataset", "geo", "period"], "left_semi")), progress)
    tables = warehouse_tables(spark, filled, d, keep_raw=True)
    indicators = tables["fact_indicator"].persist()
    tables["fact_indicator"] = indicators.where("value is not null or _raw is not null")
    tables = {k: v.persist() for k, v in tables.items()}
    plain = {k: v.drop("_raw") for k, v in tables.items()}
    _write_recorded(store, fp, "rejected", indicators.where("value is null and _raw is null").drop("_raw"), progress)
    carry = store.current()
    carry.update({k: progress[k] for k in STATE_TABLES + REPORT_TABLES})
    store.commit(fp, carry)
    checks = [integrity.conform_violations(tables), integrity.null_violations(plain),
              integrity.key_violations(plain), integrity.orphan_facts(plain)]
    clean = integrity.all_clear(*checks)
    counts = {r.table_name: r.row_count for r in star.table_counts(plain).collect()}
    if clean:
        for name in WAREHOUSE_TABLES:
            _write_recorded(store, fp, name, plain[name], progress, known=counts[name])
        carry.update({k: progress[k] for k in WAREHOUSE_TABLES})
        store.commit(fp, carry)
    for v in (*tables.values(), indicators):
        v.unpersist()
    return _report({**counts, **{k: progress[k][1] for k in REPORT_TABLES}}, clean)


def _report(counts: dict[str, int], clean: bool) -> list[tuple[str, int, bool]]:
    """Rows built per table; the indicator fact counts the rows set apart from it."""
    built = {**counts, "fact_indicator": counts["fact_indicator"] + counts["rejected"]}
    return [(name, built[name], clean or name in REPORT_TABLES) for name in WAREHOUSE_TABLES + REPORT_TABLES]


def _loaded(m: dict | None, fp: str, names) -> bool:
    return m is not None and all(n in m["tables"] and f"fp={fp}/" in m["tables"][n] for n in names)


def run_load(spark: SparkSession, d: Deliveries, store: TableStore) -> DataFrame:
    """Validate deliveries, build the warehouse, check it and write it, resuming recorded progress.

    A rerun over the same input finds its committed state and tables and
    writes nothing.
    """
    apply_job_conf(spark)
    fp = input_fingerprint(d)
    m = store.manifest()
    if _loaded(m, fp, STATE_TABLES + REPORT_TABLES + WAREHOUSE_TABLES):
        return _result(spark, _report(m["counts"], True))
    progress = store.progress(fp)
    if _loaded(m, fp, STATE_TABLES + REPORT_TABLES):
        progress.update({t: (m["tables"][t], m["counts"][t]) for t in STATE_TABLES + REPORT_TABLES})
    if all(t in progress for t in STATE_TABLES):
        state = PanelState(*[spark.read.parquet(progress[t][0]) for t in STATE_TABLES])
    else:
        state, _ = merge(PanelState.empty(spark), d.lines, d.files, d.specs, d.geo)
    return _result(spark, _finish(spark, store, fp, d, state, progress))


def run_incremental(spark: SparkSession, d: Deliveries, store: TableStore) -> DataFrame:
    """Merge files not yet loaded into the stored state and warehouse; a no-op when nothing is new."""
    apply_job_conf(spark)
    m = store.manifest()
    fp = input_fingerprint(d)
    if m is None or not all(t in m["tables"] for t in STATE_TABLES) or f"fp={fp}/" in m["tables"]["audit"]:
        return run_load(spark, d, store)
    state = PanelState(*[spark.read.parquet(m["tables"][t]) for t in STATE_TABLES])
    new_state, changed = merge(state, d.lines, d.files, d.specs, d.geo)
    progress = store.progress(fp)
    if not changed:
        return run_load(spark, d, store)
    return _result(spark, _finish(spark, store, fp, d, new_state, progress))


# ------------------------------------------------------------------ queries


def load_warehouse(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Whole load job into a store folder (a fresh one when none is given)."""
    store = TableStore(spark, root or default_root(spark, "load"))
    return run_load(spark, read_deliveries(spark, folder), store)


def resume_load(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Continue a load whose store may hold progress of an interrupted run."""
    return run_load(spark, read_deliveries(spark, folder), TableStore(spark, root))


def incremental_load(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Merge deliveries that arrived since the store's last load."""
    return run_incremental(spark, read_deliveries(spark, folder), TableStore(spark, root))


def load_delivered_files(spark: SparkSession, folder: str, delivered: str, root: str | None = None) -> DataFrame:
    """Load the warehouse from the cube files in `delivered`, gzipped or plain, and return the filled panel.

    `folder` holds the tables cube_files, dataset_specs and geo_units. Listed
    files that are absent or damaged count as incomplete and are reported in the
    store's table `unread_files`; the others are loaded. Files not listed are
    ignored. Loading the same files again changes nothing.
    """
    apply_job_conf(spark)
    store = TableStore(spark, root or default_root(spark, "delivered"))
    files, specs, geo = (read_table(spark, folder, name) for name in ("cube_files", "dataset_specs", "geo_units"))
    found = materialize(read_delivered(spark, delivered, files))
    damaged = found.where("line_no < 0").select("file_name", F.col("text").alias("reason"))
    names = found.select("file_name").distinct().withColumn("_found", F.lit(True))
    unread = materialize(files.select("file_name").join(names, "file_name", "left").join(damaged, "file_name", "left")
                         .where("_found is null or reason is not null")
                         .select("file_name", F.coalesce("reason", F.lit("absent or empty")).alias("reason")))
    lines = (found.join(unread.select("file_name"), "file_name", "left_anti")
             .withColumn("line_id", F.xxhash64("file_name", "line_no")))
    # Without a declared count a file is never complete.
    readable = files.join(unread, "file_name", "left").withColumn(
        "declared_lines", F.when(F.col("reason").isNull(), F.col("declared_lines"))).select(files.columns)
    d = Deliveries(lines, readable, specs, geo)
    run_load(spark, d, store)
    fp = input_fingerprint(d)
    if not _loaded(store.manifest(), fp, ["unread_files"]):
        path = store.write_version("unread_files", unread, fp)
        store.commit(fp, {**store.current(), "unread_files": (path, unread.count())})
    return store.read("filled").select("dataset", "measure", "geo", "period", "value", "flag", "filled", "is_imputed")


def stored_tables(store: TableStore, names=WAREHOUSE_TABLES) -> dict[str, DataFrame]:
    return {n: store.read(n) for n in names}


def loaded_tables(spark: SparkSession, store: TableStore, d: Deliveries) -> tuple[dict[str, DataFrame], str]:
    """The warehouse of the last load of this input, rejected indicator rows included: as written
    when its checks passed, otherwise as built from the load's recorded panel state."""
    fp = input_fingerprint(d)
    if _loaded(store.manifest(), fp, WAREHOUSE_TABLES + REPORT_TABLES):
        tables = stored_tables(store)
        tables["fact_indicator"] = tables["fact_indicator"].unionByName(store.read("rejected"))
        return tables, fp
    progress = store.progress(fp)
    filled = spark.read.parquet(progress["filled"][0])
    return warehouse_tables(spark, filled, d), fp


def analyse_warehouse(spark: SparkSession, store: TableStore, d: Deliveries) -> DataFrame:
    """Every analysis output from the loaded warehouse; returns profiles with cluster labels.

    The outputs are small and take their time in many short steps, so they are written side by side.
    """
    def write(name: str, df: DataFrame) -> DataFrame:
        written[f"analysis_{name}"] = (store.write_version(f"analysis_{name}", df, fp), -1)
        return spark.read.parquet(written[f"analysis_{name}"][0])

    written: dict[str, tuple[str, int]] = {}
    t, fp = loaded_tables(spark, store, d)
    panel = star.wide_panel(
        star.star_flow(t["fact_flow"], t["dim_entity"], t["dim_time"], t["dim_flow_type"]),
        star.star_indicator(t["fact_indicator"], t["dim_entity"], t["dim_time"], t["dim_indicator"]))
    panel_path = store.write_version("analysis_wide_panel", panel, fp)
    panel = spark.read.parquet(panel_path)
    totals = trends.period_totals(panel)
    means = trends.recent_net_mean(panel)
    top = trends.top_net_entities(means)
    profile = write("entity_profile", trends.entity_profile(panel))
    z = write("standardized_features", stats.standardized_features(profile))
    outputs = {
        "period_totals": totals, "endpoint_change": trends.endpoint_change(totals),
        "recent_net_mean": means, "top_net_entities": top,
        "top_entity_history": trends.top_entity_history(panel, top),
        "pearson_tests": stats.pearson_tests(profile),
        "correlation_matrix": stats.correlation_matrix(profile), "regression_line": stats.regression_line(profile),
    }
    with ThreadPoolExecutor(WRITES_SIDE_BY_SIDE) as pool:
        clusters = pool.submit(cluster.kmeans_elbow_and_assign, z)
        list(pool.map(write, outputs, outputs.values()))
        elbow, assign = clusters.result()
        labels = write("kmeans_assign", assign)
        assign.unpersist()
        outputs = {"kmeans_elbow": elbow, "cluster_members": cluster.cluster_members(labels),
                   "cluster_profile": cluster.cluster_profile(labels, profile)}
        list(pool.map(write, outputs, outputs.values()))
    store.commit(fp, {**store.current(), **written})
    return profile.join(labels, "entity", "left")


def analyse_panel(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the warehouse (or reuse a loaded store) and produce every analysis output."""
    store = TableStore(spark, root or default_root(spark, "analyse"))
    d = read_deliveries(spark, folder)
    run_load(spark, d, store)
    return analyse_warehouse(spark, store, d)


def orphan_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Foreign-key check over the flow, indicator and forecast facts."""
    from cubewright.plans.forecasting import ForecastBuild
    from cubewright.plans.build import WarehouseBuild
    b = WarehouseBuild.from_folder(spark, folder, materialize_panel=True)
    tables = {k: materialize(v) for k, v in b.tables().items()}
    tables["fact_forecast"] = materialize(ForecastBuild(b).fact)
    base = read_table(spark, folder, "time_periods")
    tables["dim_time_extended"] = base.unionByName(warehouse.extend_time_dim(base))
    return integrity.orphan_facts(tables)


# ------------------------------------------------------------------ forecasts


def extend_stored_time(store: TableStore, time_periods: DataFrame, fp: str) -> DataFrame:
    """Append the forecast years that the stored time dimension lacks, and return them.

    A store without a time dimension starts from `time_periods`.
    """
    time = store.read("time_dim")
    known = time is not None
    time = time if known else time_periods
    extra = warehouse.extend_time_dim(time)
    if not known or not extra.isEmpty():
        path = store.write_version("time_dim", time.unionByName(extra), fp)
        store.commit(fp, {**store.current(), "time_dim": (path, store.spark.read.parquet(path).count())})
    return extra


def extend_time_dim(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Append the missing forecast years to the store's time dimension; a rerun appends nothing."""
    apply_job_conf(spark)
    store = TableStore(spark, root or default_root(spark, "time"))
    return extend_stored_time(store, read_table(spark, folder, "time_periods"), "time")


def publish(spark: SparkSession, store: TableStore, fact: DataFrame, time_periods: DataFrame,
            entity: DataFrame, types: DataFrame, fp: str, history: str | None = None) -> DataFrame:
    """Extend the stored time dimension, check forecast keys, then replace the forecast set atomically.

    With a name for `history`, the same commit keeps the set under that name too.
    """
    n_new = extend_stored_time(store, time_periods, fp).count()
    time_ext = store.read("time_dim")
    fact = fact.persist()
    orphans = integrity.orphan_facts({"fact_forecast": fact, "dim_entity": entity,
                                      "dim_time_extended": time_ext, "dim_flow_type": types})
    ok = orphans.isEmpty()
    n_fact = fact.count()
    if ok:
        path = store.write_version("fact_forecast", fact, fp)
        names = ["fact_forecast", history] if history else ["fact_forecast"]
        store.commit(fp, {**store.current(), **{name: (path, n_fact) for name in names}})
    fact.unpersist()
    return _result(spark, [("time_dim", n_new, n_new > 0), ("fact_forecast", n_fact, ok)])


def run_forecast(spark: SparkSession, store: TableStore, d: Deliveries, history: str | None = None) -> DataFrame:
    """Fit and choose models, add forests, report quality and publish; returns the published set.

    The reports are committed first, as tables `report_*`, so they can be read even when publishing fails.
    """
    from cubewright.plans.build import WarehouseBuild
    from cubewright.plans.forecasting import ForecastBuild
    b = WarehouseBuild(d, materialize_panel=True)
    fb = ForecastBuild(b)
    fp = input_fingerprint(d)
    fits_path = store.write_version("model_fits", fb.fits, fp)
    fits = spark.read.parquet(fits_path)
    choice = FC.select_model(fb.eligibility, FC.holdout_rmse(fits))
    report = {"select_model": choice, "error_summary": FC.error_summary(choice),
              "method_counts": FC.method_counts(choice), "best_fit_series": FC.best_fit_series(choice)}
    written = {f"report_{name}": (store.write_version(f"report_{name}", df, fp), -1) for name, df in report.items()}
    store.commit(fp, {**store.current(), **written})
    fact = FC.fact_forecast(FC.forecast_selected(choice, fits), fb.forest, b.dim_entity)
    publish(spark, store, fact, d.time, b.dim_entity, b.dim_flow_type, fp, history)
    out = store.read("fact_forecast")
    return out if out is not None else spark.createDataFrame([], fact.schema)


def forecast_and_publish(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Reread the cubes, fit and choose models, add forests, report quality and publish."""
    store = TableStore(spark, root or default_root(spark, "forecast"))
    return run_forecast(spark, store, read_deliveries(spark, folder, with_time=True))


def forecast_revisions(spark: SparkSession, folder: str, root: str | None = None, cutoff: datetime | None = None) -> DataFrame:
    """How forecasts changed between two publications as further deliveries came in.

    The first set is made from the files received up to `cutoff` (default: the
    arrival of half of them), the second from all. The second becomes the
    published one, and both stay in the store as `forecast_set_<time>`, named for the
    last arrival that they know of. A set that is there already is not made again.
    """
    apply_job_conf(spark)
    store = TableStore(spark, root or default_root(spark, "revisions"))
    d = read_deliveries(spark, folder, with_time=True)
    n, last = d.files.agg(F.count("*"), F.max("received_at")).first()
    first = cutoff or d.files.select("received_at").orderBy("received_at").offset((n - 1) // 2).first()[0]
    sets = []
    for created in (first, last):
        files = d.files.where(F.col("received_at") <= F.lit(created))
        known = Deliveries(d.lines.join(files.select("file_name"), "file_name", "left_semi"), files, d.specs, d.geo, d.time)
        name = f"forecast_set_{created.isoformat()}"
        if not _loaded(store.manifest(), input_fingerprint(known), [name]):
            run_forecast(spark, store, known, name)
        sets.append(store.read(name))
    return FC.forecast_revisions(*sets, warehouse.dim_entity(d.geo), warehouse.dim_flow_type(d.specs), first, last)


def publish_forecasts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Build the forecast fact and publish it; returns what was appended and replaced."""
    from cubewright.plans.build import WarehouseBuild
    from cubewright.plans.forecasting import ForecastBuild
    store = TableStore(spark, root or default_root(spark, "publish"))
    d = read_deliveries(spark, folder, with_time=True)
    b = WarehouseBuild(d, materialize_panel=True)
    return publish(spark, store, ForecastBuild(b).fact, d.time, b.dim_entity, b.dim_flow_type,
                   input_fingerprint(d))


def forecast_lookup(spark: SparkSession, folder: str, code: str | None = None, flow_type: str = "inflow",
                    root: str | None = None) -> DataFrame:
    """Published forecasts of one entity and flow type (default: the first code that has any, inflow).

    Reads the store's published set; a store without one gets it first.
    """
    root = root or default_root(spark, "lookup")
    if TableStore(spark, root).read("fact_forecast") is None:
        forecast_and_publish(spark, folder, root)
    store = TableStore(spark, root)
    d = read_deliveries(spark, folder)
    entity = warehouse.dim_entity(d.geo)
    return FC.forecast_lookup(store.read("fact_forecast"), entity, warehouse.dim_flow_type(d.specs), code, flow_type)
