"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from revlens import jobs
from tests.compare import data_root, diff, duck, rows_of_duck, rows_of_spark

CASES = sorted(name[:-4].lower() for name in dir(jobs) if name.endswith("_SQL") and not name.startswith("_"))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def con_root(request):
    root = data_root(request.param)
    return duck(root), root


@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, con_root, name):
    con, root = con_root
    sql = getattr(jobs, f"{name.upper()}_SQL")
    df = getattr(jobs, name)(spark, root)
    cols, expected = rows_of_duck(con, sql)
    assert df.columns == cols
    missing, extra = diff(rows_of_spark(df), expected)
    assert not missing and not extra, (missing[:3], extra[:3])
