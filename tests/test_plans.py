"""Plan shape: native jobs stay in the JVM, and time windows prune at the scan."""

import pytest

from sluice.plans import accounts, sales
from sluice.session import load_table, scratch_path

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [sales.valid_purchase_revenue_by_country, sales.cube_rollup, sales.dedup_extreme,
                                 accounts.validate_accounts, accounts.account_profile_wide
                                 ])
def test_native_jobs_have_no_python_nodes(spark, small, job):
    plan = _plan(job(spark, small))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_projection_prunes_columns(spark, small):
    plan = _plan(sales.group_by_item_stats(spark, small))
    assert "ReadSchema: struct<item:string,price:double>" in plan
