import pytest

from compare import assert_same
from cubewright.operators import forecast, star, trends, warehouse
from cubewright.plans import analysis, forecasting, warehouse_queries

ORACLES = [
    ("dim_entity", warehouse_queries.dim_entity, star.DIM_ENTITY_SQL),
    ("fact_flow", warehouse_queries.fact_flow, star.FACT_FLOW_SQL),
    ("fact_indicator", warehouse_queries.fact_indicator, star.FACT_INDICATOR_SQL),
    ("star_flow", warehouse_queries.star_flow, star.STAR_FLOW_SQL),
    ("star_indicator", warehouse_queries.star_indicator, star.STAR_INDICATOR_SQL),
    ("wide_panel", warehouse_queries.wide_panel, star.WIDE_PANEL_SQL),
    ("net_balance", warehouse_queries.net_balance, star.NET_BALANCE_SQL),
    ("net_balance_for_entity", warehouse_queries.net_balance_for_entity, star.NET_BALANCE_FOR_ENTITY_SQL),
    ("preview_facts", warehouse_queries.preview_facts, star.PREVIEW_FACTS_SQL),
    ("table_counts", warehouse_queries.table_counts, star.TABLE_COUNTS_SQL),
    ("period_totals", analysis.period_totals, trends.PERIOD_TOTALS_SQL),
    ("recent_net_mean", analysis.recent_net_mean, trends.RECENT_NET_MEAN_SQL),
    ("entity_profile", analysis.entity_profile, trends.ENTITY_PROFILE_SQL),
    ("top_net_entities", analysis.top_net_entities, trends.TOP_NET_ENTITIES_SQL),
    ("series_eligibility", forecasting.series_eligibility, forecast.SERIES_ELIGIBILITY_SQL),
    ("holdout_split", forecasting.holdout_split, forecast.HOLDOUT_SPLIT_SQL),
    ("dim_flow_type", warehouse_queries.dim_flow_type, warehouse.DIM_FLOW_TYPE_SQL),
    ("dim_source", warehouse_queries.dim_source, warehouse.DIM_SOURCE_SQL),
    ("dim_indicator", warehouse_queries.dim_indicator, warehouse.DIM_INDICATOR_SQL),
    ("extend_time_dim", warehouse_queries.extend_time_dim, warehouse.EXTEND_TIME_DIM_SQL),
    ("endpoint_change", analysis.endpoint_change, trends.ENDPOINT_CHANGE_SQL),
    ("top_entity_history", analysis.top_entity_history, trends.TOP_ENTITY_HISTORY_SQL),
]


@pytest.mark.parametrize("name,query,sql", ORACLES, ids=[n for n, _, _ in ORACLES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, query, sql):
    folder = request.getfixturevalue(which)
    assert_same(query(spark, folder), folder, sql)
