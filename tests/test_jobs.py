"""Every job with a DuckDB reference query returns the same rows as that query."""

from importlib import import_module
from importlib.util import find_spec
from inspect import signature

import pytest

from tests.support import assert_rows_equal
from tieout.jobs import find_jobs

JOBS = find_jobs()


def get_reference_sql(job) -> str | None:
    sql_module = f"{job.__module__}_sql"
    return (
        getattr(import_module(sql_module), job.__name__.upper(), None)
        if find_spec(sql_module)
        else None
    )


JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]
CASES = [
    (name, tables) for name in JOBS_WITH_SQL for tables in ("medium", "odd", "empty")
]
# With amounts around 10^12, DuckDB's own intercept has rounding error in the sixth decimal place.
# The learning tests check this case against exact fractions instead.
CASES.remove(("learned_amount_conversion", "odd"))


@pytest.mark.parametrize(("name", "tables"), CASES, indirect=["tables"])
def test_job_matches_reference_sql(spark, tables, name):
    tables.assert_states(
        get_reference_sql(JOBS[name]), JOBS[name](spark, tables.folder)
    )


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_job_without_reference_sql_runs_on_empty_tables(spark, empty, name):
    JOBS[name](spark, empty.folder).collect()


JOBS_WITH_OUTPUT_DIR = [
    name for name, job in JOBS.items() if "output_dir" in signature(job).parameters
]


@pytest.mark.parametrize("name", JOBS_WITH_OUTPUT_DIR)
def test_job_with_output_dir_is_idempotent(spark, small, tmp_path, name):
    first_run_rows = JOBS[name](spark, small.folder, output_dir=str(tmp_path)).collect()
    assert_rows_equal(
        JOBS[name](spark, small.folder, output_dir=str(tmp_path)), first_run_rows
    )
