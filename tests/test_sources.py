"""Delivered text files become numbered cube lines; damaged ones are reported alone."""

import gzip
import os
import tempfile

import pytest
from cubewright.session import small_table

# Made-up deliveries: a header, data lines, a short line and a final empty line.
LINES = ["freq,geo\\TIME_PERIOD\t2008 \t2009 ", "A,AT\t1 \t2 p", "A,BE\t: \t5 ", "A,BG\t7 ", ""]


def _folder(contents):
    folder = tempfile.mkdtemp(prefix="run-cubes-", dir="/tmp")
    for name, content in contents.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(content)
    return folder


def _names(spark, *names):
    return spark.createDataFrame([(n,) for n in names], "file_name string")


def test_small_tables_keep_their_rows_and_empty_ones_need_no_join(spark):
    schema, rows = "name string, n bigint, done boolean", [('a "quoted" name', 2**40, True), (None, None, False)]
    assert [tuple(r) for r in small_table(spark, schema, rows).collect()] == rows
    empty = small_table(spark, schema)
    assert empty.dtypes == [("name", "string"), ("n", "bigint"), ("done", "boolean")] and empty.count() == 0
    rest = spark.range(3).selectExpr("id", "string(id) AS name").join(empty, "name", "left_anti")
    assert rest.count() == 3 and "Join" not in rest._jdf.queryExecution().optimizedPlan().toString()
