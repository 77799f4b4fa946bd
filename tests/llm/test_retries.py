"""Tests that results are unchanged when every Python task fails once, on workers without the library."""

import subprocess
import sys
from pathlib import Path
from unittest.mock import patch

from pyspark import TaskContext

from tests.llm.corpus import documents, mutate_text, generate_text
from tieout import start_session
from tieout.llm import jobs
from tieout.llm.jaccard import near_duplicate_groups
from tieout.llm.repeats import find_repeats
from tieout.llm.sharding import shuffle_into_shards
from tieout.llm.token_files import write_token_matrices


def run_with_dying_tasks(work_dir: str) -> None:
    spark = start_session(
        settings={
            "spark.master": "local[4, 3]",
            "spark.ui.enabled": "false",
            "spark.checkpoint.dir": f"{work_dir}/shared",
            "spark.sql.shuffle.partitions": "2",
        }
    )
    spark.sparkContext.setLogLevel("OFF")
    docs_df = documents(
        spark, [mutate_text(generate_text(n % 10, 200), n, n % 3) for n in range(60)]
    )
    original_map_in_arrow = type(docs_df).mapInArrow

    def collect_results(run_name: str) -> list:
        result_dfs = [
            shuffle_into_shards(docs_df, 5),
            near_duplicate_groups(docs_df),
            find_repeats(docs_df, batches=2),
            write_token_matrices(
                docs_df, jobs.training_format(), f"{work_dir}/{run_name}", 4
            ),
        ]
        return [sorted(df.collect()) for df in result_dfs]

    def map_in_arrow_failing_once(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("stopped for the test")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    baseline = collect_results("undisturbed")
    with patch.object(type(docs_df), "mapInArrow", map_in_arrow_failing_once):
        assert collect_results("retried") == baseline


def test_task_retries_do_not_change_results(tmp_path):
    # The shared session disables task retries, so run this in a separate process.
    setup = f"import sys; sys.path.insert(0, {str(Path(__file__).parents[2])!r})"
    script = f"{setup}; import {__name__} as test; test.run_with_dying_tasks({str(tmp_path)!r})"
    subprocess.run([sys.executable, "-c", script], cwd=tmp_path, check=True)
