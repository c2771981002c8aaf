"""Every job with reference SQL matches DuckDB on the sf0.01 tables and the odd tables."""

import os

import pytest

from shoplytics.plans.catalog import JOBS, reference_sql
from tests.oracle import compare, duck

SQL = reference_sql()
NAMES = sorted(n for n in SQL if n in JOBS)


@pytest.fixture(scope="module")
def cons(data_dir):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return {"sf0.01": (data_dir, duck(data_dir)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, cons, name, which):
    data_dir, con = cons[which]
    compare(JOBS[name](spark, data_dir), con, SQL[name])
