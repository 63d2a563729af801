"""Structured Streaming ingest of cube files, one result per arriving file.

The stream carries cube lines (line_id, file_name, line_no, text); all lines of
a file arrive in one micro-batch. A batch takes all files that have arrived since
the last, each as a step of its own in order of arrival, so its results are those of
one batch per file. It only adds rows. Below the stream's folder lie plain Parquet tables:

* `files`: every file taken, with its step and line count;
* `cells`: headline cells of files that became current when they arrived;
* `panel`: the gap-filled series that a file touched, as they were after it;
* `net`: net migration of the entities that a file touched, likewise.

The newest rows of a series or entity are its present state, so a batch writes
what its files change and nothing else. It writes its `files` rows last, as one
file, and readers follow only batches listed there: a batch that dies half-way is
never seen, and one that is replayed after a restart finds its files taken.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cubewright.operators import cubes, deliveries, star, warehouse
from cubewright.plans.state import FILLED_SCHEMA, fill_series
from cubewright.session import materialize, small_table

LINE_SCHEMA = "line_id bigint, file_name string, line_no int, text string"
SCHEMAS = {
    "files": "file_name string, dataset string, slice_code string, released_at timestamp_ntz, declared_lines int, "
             "lines_present bigint, step bigint, attempt string",
    "cells": "file_name string, dataset string, measure string, geo string, period int, value double, flag string, "
             "attempt string",
    "panel": FILLED_SCHEMA + ", step bigint, attempt string",
    "net": "entity_id int, time_id int, inflow bigint, outflow bigint, net bigint, step bigint, attempt string",
}
SERIES = ["dataset", "geo"]


def _spans(files: DataFrame) -> DataFrame:
    """From which step each file was current for its slice, and until which: null if it still is."""
    complete = F.col("declared_lines") == F.col("lines_present")
    order = Window.partitionBy("dataset", "slice_code").orderBy("step")
    best = F.max(F.when(complete, F.struct("released_at", "file_name"))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    x = files.select("dataset", "slice_code", "step", best["file_name"].alias("file_name"))
    x = x.withColumn("_before", F.lag("file_name").over(order)).where(~F.col("file_name").eqNullSafe(F.col("_before")))
    return x.select("file_name", "dataset", F.col("step").alias("since"), F.lead("step").over(order).alias("until"))


def _at(step: str) -> Column:
    return (F.col("since") <= F.col(step)) & (F.col("until").isNull() | (F.col("until") > F.col(step)))


class CubeStream:
    """The tables of one stream and the step that takes newly arrived files into them.

    `keep` names what is kept up to date besides the audit of files: nothing,
    the panel, or the panel and the net migration that follows from it.
    """

    def __init__(self, spark: SparkSession, root: str, files: DataFrame, specs: DataFrame, geo: DataFrame,
                 keep: tuple[str, ...] = ("panel", "net")):
        self.spark, self.root, self.keep = spark, root.rstrip("/"), keep
        self.files, self.specs, self.geo = files, specs, geo

    @cached_property
    def _entity(self) -> DataFrame:
        """The entities, which stay the same while files arrive, so that not every batch numbers them again."""
        return materialize(warehouse.dim_entity(self.geo))

    def _read(self, name: str) -> DataFrame:
        try:
            return (self.spark.read.schema(SCHEMAS[name]).option("recursiveFileLookup", "true")
                    .parquet(f"{self.root}/{name}"))
        except AnalysisException:  # nothing written yet
            return small_table(self.spark, SCHEMAS[name])

    def _add(self, name: str, rows: DataFrame, attempt: str) -> None:
        columns = [c.split()[0] for c in SCHEMAS[name].split(", ")]
        rows = rows.withColumn("attempt", F.lit(attempt)).select(columns)
        (rows.coalesce(1) if name == "files" else rows).write.parquet(f"{self.root}/{name}/{attempt}")

    def _latest(self, name: str, keys: list[str], taken: DataFrame) -> DataFrame:
        """The rows written for the last file that touched each key."""
        newest = F.max("step").over(Window.partitionBy(*keys))
        return (self._read(name).join(taken.select("attempt").distinct(), "attempt", "left_semi")
                .withColumn("_newest", newest).where("step = _newest"))

    def take(self, lines: DataFrame, arrived: DataFrame | None = None) -> bool:
        """Take the files that these lines belong to, or those given; False when all were taken before."""
        before = self._read("files")
        present = lines.groupBy("file_name").agg(F.count_if(F.col("text") != "").alias("lines_present"))
        found = self.files.join(present, "file_name") if arrived is None else arrived.join(present, "file_name", "left")
        attempt, last = uuid.uuid4().hex, before.agg(F.max("step")).first()[0] or 0
        step = F.row_number().over(Window.orderBy("received_at", "file_name")) + F.lit(last)
        new = materialize(found.join(before.select("file_name"), "file_name", "left_anti")
                          .withColumn("lines_present", F.coalesce("lines_present", F.lit(0)))
                          .withColumn("step", step.cast("bigint")).withColumn("attempt", F.lit(attempt)).select(before.columns))
        try:
            if new.isEmpty():
                return False
            if self.keep:
                self._update_panel(lines, before.unionByName(new), last, attempt)
            self._add("files", new, attempt)
            return True
        finally:
            new.unpersist()

    def _update_panel(self, lines: DataFrame, taken: DataFrame, last: int, attempt: str) -> None:
        """Write the cells of files that became current after step `last`, and each series after every step that touched it."""
        spans = materialize(_spans(taken))
        added = spans.where(F.col("since") > last).select("file_name", "dataset")
        if added.isEmpty():  # a file is only ever replaced by another
            spans.unpersist()
            return
        heads = cubes.header_table(lines, added)
        found = cubes.headline_lines(cubes.data_lines(lines, added, heads, bound=self.files, specs=self.specs), self.specs, self.geo)
        self._add("cells", cubes.explode_cells(found, keep=["measure"]), attempt)

        cells = (self._read("cells").join(taken.select("file_name", "attempt"), ["file_name", "attempt"], "left_semi")
                 .join(spans.drop("dataset"), "file_name"))
        steps = F.explode(F.filter(F.array("since", "until"), lambda step: step > last)).alias("step")
        touched = cells.select(*SERIES, "since", "until").distinct().select(*SERIES, steps).distinct()
        touched = materialize(touched)
        filled = fill_series(cells.join(touched, SERIES).where(_at("step")), "step")
        # A series that no current file holds any more gets one row without a period.
        self._add("panel", touched.join(filled, [*SERIES, "step"], "left"), attempt)
        if "net" in self.keep:
            self._update_net(taken, touched, attempt)
        touched.unpersist()
        spans.unpersist()

    def _update_net(self, taken: DataFrame, touched: DataFrame, attempt: str) -> None:
        entity = self._entity
        flows = self.specs.where("kind = 'flow'").select("dataset")
        codes = touched.join(F.broadcast(flows), "dataset", "left_semi").select("geo", "step").distinct()
        panel = (self._read("panel").join(taken.select("attempt").distinct(), "attempt", "left_semi").drop("attempt")
                 .withColumnRenamed("step", "since").join(codes.select("geo").distinct(), "geo", "left_semi"))
        versions = panel.select(*SERIES, "since").distinct().withColumn(
            "until", F.lead("since").over(Window.partitionBy(*SERIES).orderBy("since")))
        known = versions.join(codes, "geo").where(_at("step"))
        rows = warehouse.flow_rows(panel.where("period is not null").join(known, [*SERIES, "since"]), self.specs, entity,
                                   warehouse.dim_time(self.spark))
        net = star.net_balance(rows, warehouse.dim_flow_type(self.specs), "step")
        changed = codes.join(entity, entity["code"] == codes["geo"]).select("entity_id", "step")
        self._add("net", changed.join(net, ["entity_id", "step"], "left"), attempt)

    # -- results after the files taken so far -----------------------------

    def audit(self) -> DataFrame:
        """Status of every listed file; one that has not arrived has no lines."""
        return deliveries.audit_files(self.files, self._read("files").select("file_name", "lines_present"))

    def panel(self) -> DataFrame:
        """The gap-filled panel."""
        return self._latest("panel", SERIES, self._read("files")).where("period is not null").select(
            "dataset", "measure", "geo", "period", "value", "flag", "filled", "is_imputed")

    def net(self) -> DataFrame:
        """The net migration view."""
        return self._latest("net", ["entity_id"], self._read("files")).where("time_id is not null").select(
            "entity_id", "time_id", "inflow", "outflow", "net")

    # -- streaming ----------------------------------------------------------

    def start(self, lines_stream: DataFrame, checkpoint: str) -> StreamingQuery:
        """Start taking files; the caller waits on the query (processAllAvailable or awaitTermination)."""
        def each(batch: DataFrame, batch_id: int) -> None:
            batch = batch.persist()
            try:
                self.take(batch)
            finally:
                batch.unpersist()

        return lines_stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).start()

    def finish(self) -> None:
        """Take the listed files that never had a line, once no more are to come."""
        self.take(small_table(self.spark, LINE_SCHEMA), self.files)
