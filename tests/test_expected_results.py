"""Check each job's output against its DuckDB reference query, where one exists."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

import pytest

from adloom.cli import discover_jobs
from tests.support import assert_matches_sql


def _get_job_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), f"{job.__name__.upper()}_SQL", None)
        if find_spec(module_name)
        else None
    )


JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if _get_job_sql(job)
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, rough_data, name):
    assert_matches_sql(
        JOBS_WITH_SQL[name](spark, rough_data),
        _get_job_sql(JOBS_WITH_SQL[name]),
        rough_data,
    )
