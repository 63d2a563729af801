"""Small hand-built delivery tables for worked cases.

All codes, names and numbers here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from cubewright.sources.tables import Deliveries

SPEC_SCHEMA = ("dataset string, source_id int, measure string, kind string, unit string, description string, "
               "filter array<struct<dim:string,value:string>>")
GEO_SCHEMA = ("geo string, name string, level int, country string, is_member boolean, member_since string, "
              "region_group string")
FILE_SCHEMA = ("file_name string, dataset string, slice_code string, released_at timestamp_ntz, "
               "received_at timestamp_ntz, declared_lines int, checksum string")
LINE_SCHEMA = "line_id bigint, file_name string, line_no int, text string"

FLOW_FILTER = [("freq", "A"), ("unit", "NR"), ("sex", "T")]

SPECS = [
    ("imm", 1, "inflow", "flow", "persons", "Inflow", FLOW_FILTER),
    ("emi", 2, "outflow", "flow", "persons", "Outflow", FLOW_FILTER),
    ("pop", 3, "population", "indicator", "persons", "Population", [("freq", "A")]),
    ("gdp", 4, "gdp", "indicator", "euro", "GDP", [("freq", "A")]),
    ("une", 5, "unemployment", "indicator", "percent", "Unemployment", [("freq", "A")]),
]

GEO = [
    ("XU", "Total", 0, None, False, None, None),
    ("AT", "Austria-like", 1, "AT", True, "1995-01-01", "West"),
    ("BE", "Belgium-like", 1, "BE", True, "1958-01-01", "West"),
    ("BG", "Bulgaria-like", 1, "BG", True, "2007-13-01", "East"),
    ("NO", "Outsider", 1, "NO", False, None, "North"),
]


def ts(day: int) -> dt.datetime:
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=day)


def deliveries(spark, files: dict[str, tuple[str, str, int, int, list[str]]], specs=SPECS, geo=GEO,
               declared: dict[str, int | None] | None = None) -> Deliveries:
    """files: name -> (dataset, slice, released day, received day, lines with '|' for tabs)."""
    line_rows, file_rows = [], []
    lid = 0
    for name, (dataset, slice_code, rel, rec, lines) in files.items():
        for no, text in enumerate(lines):
            lid += 1
            line_rows.append((lid, name, no, text.replace("|", "\t")))
        n = sum(1 for t in lines if t != "")
        dec = (declared or {}).get(name, n)
        file_rows.append((name, dataset, slice_code, ts(rel), ts(rec), dec, "0"))
    return Deliveries(spark.createDataFrame(line_rows, LINE_SCHEMA), spark.createDataFrame(file_rows, FILE_SCHEMA),
                      spark.createDataFrame(specs, SPEC_SCHEMA), spark.createDataFrame(geo, GEO_SCHEMA))
