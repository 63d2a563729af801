"""Constraint checks that gate every warehouse write.

Parquet tables declare types but enforce neither lengths, nulls, keys nor
references, so each is checked by a query. Each check reads a table once:
per-row violations are collected into a small array and exploded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubewright.functions import columns as C

# Declared maximum lengths of text columns, in characters.
MAX_LENGTHS = {
    "dim_entity": {"name": 100, "code": 10, "region": 50},
    "dim_flow_type": {"name": 100, "category": 50},
    "dim_source": {"name": 100, "dataset": 50, "kind": 50, "filter_text": 255},
    "dim_indicator": {"name": 100, "unit": 50, "description": 255},
    "fact_flow": {"flag": 20},
    "fact_indicator": {"flag": 20},
}

# Columns that may hold nulls; every other column is required.
NULLABLE = {
    "dim_entity": {"region", "joined_on"},
    "dim_time": {"quarter", "month"},
    "dim_flow_type": {"category"},
    "dim_source": {"kind", "filter_text"},
    "dim_indicator": {"description"},
    "fact_flow": {"amount", "flag"},
    "fact_indicator": {"flag"},
    "fact_forecast": set(),
}

PRIMARY_KEYS = {
    "dim_entity": ["entity_id"], "dim_time": ["time_id"], "dim_flow_type": ["type_id"],
    "dim_source": ["source_id"], "dim_indicator": ["indicator_id"], "fact_flow": ["id"],
    "fact_indicator": ["id"], "fact_forecast": ["id"],
}

NATURAL_KEYS = {
    "fact_flow": ["entity_id", "time_id", "type_id", "source_id"],
    "fact_indicator": ["entity_id", "time_id", "indicator_id", "source_id"],
}

# (fact, column, dimension, dimension column)
FOREIGN_KEYS = [
    ("fact_flow", "entity_id", "dim_entity", "entity_id"),
    ("fact_flow", "time_id", "dim_time", "time_id"),
    ("fact_flow", "type_id", "dim_flow_type", "type_id"),
    ("fact_flow", "source_id", "dim_source", "source_id"),
    ("fact_indicator", "entity_id", "dim_entity", "entity_id"),
    ("fact_indicator", "time_id", "dim_time", "time_id"),
    ("fact_indicator", "indicator_id", "dim_indicator", "indicator_id"),
    ("fact_indicator", "source_id", "dim_source", "source_id"),
    ("fact_forecast", "entity_id", "dim_entity", "entity_id"),
    ("fact_forecast", "time_id", "dim_time_extended", "time_id"),
    ("fact_forecast", "type_id", "dim_flow_type", "type_id"),
]

BIGINT_LIMIT = 9.223372036854775e18
DECIMAL_18_2_LIMIT = 1e16


def _union(parts: list[DataFrame], schema: str, spark) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, parts)


def conform_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Values too long for their declared length or too large for their type.

    Facts built with keep_raw carry the unrounded-to-type value in _raw, so a
    number that would not fit is reported rather than silently nulled.
    """
    parts = []
    spark = next(iter(tables.values())).sparkSession
    for name, df in tables.items():
        checks = []
        for col, limit in MAX_LENGTHS.get(name, {}).items():
            checks.append((col, F.length(F.col(col)) > limit, F.col(col).cast("string")))
        if "_raw" in df.columns:
            limit = BIGINT_LIMIT if name == "fact_flow" else DECIMAL_18_2_LIMIT
            col = "amount" if name == "fact_flow" else "value"
            checks.append((col, F.abs(F.col("_raw")) >= limit, F.col("_raw").cast("string")))
        if not checks:
            continue
        key = F.col(df.columns[0]).cast("string")
        found = F.filter(F.array(*[F.when(bad, F.struct(F.lit(c).alias("column_name"), text.alias("value_text")))
                                   for c, bad, text in checks]), lambda v: v.isNotNull())
        parts.append(df.select(key.alias("row_key"), F.explode(found).alias("v")).select(
            F.lit(name).alias("table_name"), F.col("v.column_name").alias("column_name"), "row_key",
            F.col("v.value_text").alias("value_text")))
    return _union(parts, "table_name string, column_name string, row_key string, value_text string", spark)


def null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls in required columns, one row per table, column and row."""
    parts = []
    spark = next(iter(tables.values())).sparkSession
    for name, df in tables.items():
        required = [c for c in df.columns if not c.startswith("_") and c not in NULLABLE.get(name, set())]
        if not required:
            continue
        found = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]),
                         lambda v: v.isNotNull())
        parts.append(df.select(F.col(df.columns[0]).cast("string").alias("row_key"),
                               F.explode(found).alias("column_name")).select(
            F.lit(name).alias("table_name"), "column_name", "row_key"))
    return _union(parts, "table_name string, column_name string, row_key string", spark)


def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary and natural key values held by more than one row."""
    parts = []
    spark = next(iter(tables.values())).sparkSession
    for name, df in tables.items():
        for kind, keys in (("primary", PRIMARY_KEYS.get(name)), ("natural", NATURAL_KEYS.get(name))):
            if not keys:
                continue
            text = F.concat_ws(",", *[C.null_safe_text(F.col(k)) for k in keys])
            parts.append(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
                         .where(F.col("occurrences") > 1)
                         .select(F.lit(name).alias("table_name"), F.lit(kind).alias("key_name"),
                                 text.alias("key_text"), F.col("occurrences").cast("bigint")))
    return _union(parts, "table_name string, key_name string, key_text string, occurrences bigint", spark)


def orphan_facts(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose foreign key matches no dimension row; null keys count as unmatched."""
    parts = []
    spark = next(iter(tables.values())).sparkSession
    for fact, col, dim, dim_col in FOREIGN_KEYS:
        if fact not in tables or dim not in tables:
            continue
        d = C.broadcast_if_small(tables[dim].select(F.col(dim_col).alias(col)).distinct())
        parts.append(tables[fact].select("id", col).join(d, col, "left_anti").select(
            F.lit(fact).alias("table_name"), F.lit(col).alias("column_name"),
            F.col("id").cast("bigint").alias("fact_id"), F.col(col).cast("int").alias("value")))
    return _union(parts, "table_name string, column_name string, fact_id bigint, value int", spark)


def all_clear(*reports: DataFrame) -> bool:
    """True when every report is empty, tested in one job."""
    from functools import reduce
    marks = [r.select(F.lit(i).alias("report")) for i, r in enumerate(reports)]
    return reduce(DataFrame.unionByName, marks).isEmpty()
