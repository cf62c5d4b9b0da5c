"""Compare each job with its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

import importlib
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.awkward import write_edge_case_warehouse
from tests.builders import LARGE_DATA_CONF, make_rule_sheet, write_warehouse
from tests.compare import assert_matches_sql
from tillwatch.cli import all_jobs
from tillwatch.sources import schemas

JOBS = all_jobs()

# Estimates, models, samples and file timestamps have no exact expected result, and a run that
# depends on a previous run's state cannot be expressed as one query. These are tested separately.
JOBS_WITHOUT_SQL = {
    "approx_amount_quantiles",
    "approx_distinct_profile",
    "delivery_volume_forecast",
    "last_refresh",
    "lookback_quality_run",
    "missing_amount_estimates",
    "named_table_refresh",
    "published_results",
    "sampled_error_rates",
    "store_dormancy_risk",
    "unusual_row_scores",
}

SCENARIO_CONFS = {
    "ordinary": {},
    "awkward": {**LARGE_DATA_CONF, "spark.sql.session.timeZone": "Pacific/Auckland"},
    "empty": {"spark.sql.ansi.enabled": "false"},
}


def get_reference_sql(name: str) -> str | None:
    return getattr(
        importlib.import_module(f"{JOBS[name].__module__}_sql"), name.upper(), None
    )


@pytest.fixture(scope="module")
def folders(sample_data, tmp_path_factory) -> dict[str, str]:
    measures = ["pos_sales_amt", "pos_unit_sales_qty"]
    all_rules = make_rule_sheet(
        "XA", schemas.CHECK_FLAGS, **dict.fromkeys(schemas.COLUMN_CHECKS, measures)
    )
    return {
        "ordinary": str(sample_data / "sf0.01"),
        "awkward": write_edge_case_warehouse(tmp_path_factory.mktemp("awkward")),
        "empty": write_warehouse(
            tmp_path_factory.mktemp("empty"), rule_matrix=all_rules
        ),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected jobs concurrently, since each small job uses only one core."""

    def run_job(name: str, scenario: str):
        session = spark.newSession()
        for key, value in SCENARIO_CONFS[scenario].items():
            session.conf.set(key, value)
        return JOBS[name](session, folders[scenario]).toArrow()

    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.function is test_job_matches_its_statement
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {case: pool.submit(run_job, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SCENARIO_CONFS)
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_its_statement(results, folders, name, tables):
    result = results[name, tables].result()
    assert result.num_rows > 0 or tables == "empty"
    if name not in JOBS_WITHOUT_SQL:
        assert_matches_sql(result, get_reference_sql(name), folders[tables])


def test_every_exact_job_has_reference_sql():
    assert {
        name for name in JOBS if get_reference_sql(name) is None
    } == JOBS_WITHOUT_SQL
