"""Tests for publishing and reporting on an archived run, checked against reference SQL."""

from __future__ import annotations

import pytest

from shelfcast import run_report
from shelfcast.plans.publish import publish_latest_run
from shelfcast.queries import jobs_sql
from tests.support.compare import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def published(spark, awkward_warehouse, tmp_path_factory):
    return publish_latest_run(
        spark, awkward_warehouse, str(tmp_path_factory.mktemp("run"))
    )


@pytest.fixture(scope="module")
def report_folder(spark, published, tmp_path_factory):
    report_dir = tmp_path_factory.mktemp("report")
    run_report(spark, published.location, str(report_dir))
    return report_dir


@pytest.mark.parametrize("name", jobs_sql.PUBLISHED_TABLES)
def test_published_table_matches_latest_run(published, awkward_warehouse, name):
    expected = run_sql(awkward_warehouse, jobs_sql.PUBLISHED_TABLES[name])
    assert_same_rows(published.read_table(name), expected)
