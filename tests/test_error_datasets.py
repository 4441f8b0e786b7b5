"""Every row a job reads is either used or found in its error dataset."""

import json

import pytest

from sluice.plans import  sales
from sluice.session import load_table, scratch_path
from sluice.sinks.errors import read_errors


@pytest.fixture
def run(spark, small):
    def run(job, **options):
        path = scratch_path(spark, "test_errors")
        rows = job(spark, small, errors_path=path, **options)
        errors = read_errors(spark, path)
        assert errors.where("input is null or code is null or message is null or stage is null").count() == 0
        return rows, errors.count()

    return run


def object_id(payload):
    """The numeric account id of a JSON object, None without one, False for anything else."""
    try:
        found = json.loads(bytes(payload).decode()) if payload is not None else None
    except ValueError:
        return False
    if not isinstance(found, dict):
        return False
    return found["account_id"] if isinstance(found.get("account_id"), int) else None


def test_purchase_lines(spark, small, run):
    lines = load_table(spark, small, "purchases")
    valid = lines.where("price between 0.01 and 10000 and not isnan(price) and quantity >= 1").count()
    assert run(sales.valid_purchase_revenue_by_country)[1] == lines.count() - valid > 0
