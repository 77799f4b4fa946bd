"""Tests that the documentation is in sync with the code."""

import re
from pathlib import Path

from tests.support import assert_rows_equal
from tieout.jobs import find_jobs

ROOT = Path(__file__).parents[1]


def test_readme_examples_run(spark):
    namespace = {}
    for example in re.findall(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL
    ):
        exec(example, namespace)
    statuses = [(1, "matching"), (2, "different"), (3, "left_only"), (4, "right_only")]
    assert_rows_equal(namespace["result"].key_status(), statuses)
    assert_rows_equal(
        namespace["result"].column_differences("balance"), [(2, 5.0, 7.5)]
    )


def test_every_job_is_listed_with_its_docstring_summary():
    jobs_markdown = (ROOT / "docs/jobs.md").read_text()
    documented_jobs = dict(
        re.findall(r"^\| `(\w+)` \| (.*) \|$", jobs_markdown, re.MULTILINE)
    )
    assert documented_jobs == {
        name: job.__doc__.splitlines()[0] for name, job in find_jobs().items()
    }
