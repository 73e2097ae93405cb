import math

import pytest

from shelfline.plans import dashboard
from tests.conftest import duck

KEYS = 4


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cube_matches_sql(spark, request, folder):
    """Row by row with a relative tolerance: means of cents often lie on a rounding limit."""
    source = request.getfixturevalue(folder)
    got = {tuple(r)[:KEYS]: tuple(r)[KEYS:] for r in dashboard.sales_dashboard_cube(spark, source).collect()}
    expected = {r[:KEYS]: r[KEYS:] for r in duck(source).sql(dashboard.SALES_DASHBOARD_CUBE_SQL).fetchall()}
    assert got.keys() == expected.keys()
    for key, values in got.items():
        for a, b in zip(values, expected[key]):
            assert a == b or math.isclose(a, b, rel_tol=1e-12), key
