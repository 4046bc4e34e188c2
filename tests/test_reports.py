"""Check each report that has an exact result against its SQL statement or the pure-Python reference model."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import expected
from tests.support.columns import REPORT_COLUMNS
from tests.support.compare import assert_columns, assert_matches_sql, assert_same_rows
from tillhouse.plans.catalogue import REPORTS
from tillhouse.scratch import materialize
from tillhouse.statements import load_sql_statements

SQL_REPORTS = list(load_sql_statements("tillhouse.plans"))
MODELLED_REPORTS = [name for name in REPORTS if hasattr(expected, name)]
PROPERTY_TESTED_REPORTS = [
    "approx_distinct_cards",
    "approx_frequent_items",
    "approx_receipt_quantiles",
    "card_segments",
    "cashier_anomaly_scores",
    "frequent_baskets",
    "item_recommendations",
    "revenue_forecast",
]


@pytest.fixture(scope="module")
def results(spark, data, request):
    """Yield a future for each selected report. Reports run concurrently because a small one leaves most cores idle."""

    def run_report(name: str):
        return materialize(REPORTS[name](spark, data))

    tests = [test for test in request.session.items if "results" in test.fixturenames]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_report, name)
        for name in dict.fromkeys(test.callspec.params["name"] for test in tests)
    }
    pool.shutdown(cancel_futures=True)


def test_all_reports_are_covered():
    assert sorted(
        [*SQL_REPORTS, *MODELLED_REPORTS, *PROPERTY_TESTED_REPORTS]
    ) == sorted(REPORTS)


@pytest.mark.parametrize("name", REPORTS)
def test_report_has_expected_columns(results, name):
    assert_columns(results[name].result(), REPORT_COLUMNS[name])


@pytest.mark.parametrize("name", SQL_REPORTS)
def test_report_matches_sql(results, data, name):
    assert_matches_sql(results[name].result(), "tillhouse.plans", name, data)


@pytest.mark.parametrize("name", MODELLED_REPORTS)
def test_report_matches_reference_model(results, world, name):
    assert_same_rows(results[name].result(), getattr(expected, name)(world))
