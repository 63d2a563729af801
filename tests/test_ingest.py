import pytest

from compare import assert_same
from cubewright.operators import cubes, deliveries
from cubewright.plans import ingest

ORACLES = [
    ("current_deliveries", deliveries.CURRENT_DELIVERIES_SQL),
    ("late_deliveries", deliveries.LATE_DELIVERIES_SQL),
    ("read_cube_headers", cubes.READ_CUBE_HEADERS_SQL),
    ("parse_cells", cubes.PARSE_CELLS_SQL),
    ("headline_cells", cubes.HEADLINE_CELLS_SQL),
    ("cell_conflicts", cubes.CELL_CONFLICTS_SQL),
    ("observations", cubes.OBSERVATIONS_SQL),
    ("interpolate_gaps", cubes.INTERPOLATE_GAPS_SQL),
    ("imputation_summary", cubes.IMPUTATION_SUMMARY_SQL),
    ("flag_counts", cubes.FLAG_COUNTS_SQL),
    ("rejected_geos", cubes.REJECTED_GEOS_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[n for n, _ in ORACLES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_same(getattr(ingest, name)(spark, folder), folder, sql)
