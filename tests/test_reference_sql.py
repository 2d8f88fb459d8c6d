"""Each job with reference SQL returns the same rows as that SQL.

Checked over the sf0.01 tables and over the small tables with nulls,
repeated rows and repeated keys.
"""

import pytest

from shelfwise import jobs
from shelfwise.operators.sql import reference_sql

from compare import diff, duck

CASES = sorted(reference_sql())


@pytest.mark.slow
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_root, name, folder):
    tables = f"{data_root}/{folder}"
    got = getattr(jobs, name)(spark, tables).toPandas()
    want = duck(tables, reference_sql()[name])
    assert not diff(got, want), diff(got, want)
