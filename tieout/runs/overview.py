"""Run every comparison in a registry and summarize the outcomes."""

from __future__ import annotations

import logging
from dataclasses import replace
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import DataFrame

from tieout.errors import Refusal
from tieout.frames import create_local_df
from tieout.operators.keys import KeyStatsCache
from tieout.plans.definition import ComparisonDefinition
from tieout.plans.entry import parse_entry
from tieout.plans.registry import Registry
from tieout.runs.folders import run_folder
from tieout.runs.run import ComparisonRun, RunSettings
from tieout.session import parallel_map
from tieout.storage.exports import export

log = logging.getLogger(__name__)

COMPARED, FAILED = "compared", "failed"


class Outcome(NamedTuple):
    """An overview row, with counts and a state on success or an error message otherwise."""

    comparison_name: str
    outcome: str
    matching: int | None = None
    different: int | None = None
    left_only: int | None = None
    right_only: int | None = None
    state: str | None = None
    message: str | None = None


_OVERVIEW_SCHEMA = """comparison_name string, outcome string, matching bigint, different bigint,
    left_only bigint, right_only bigint, state string, message string"""


def run_registry(
    registry: Registry, run_id: str, settings: RunSettings, max_workers: int = 4
) -> DataFrame:
    """Run all entries, ``max_workers`` at a time, then write and return one overview row each.

    ``outcome`` is ``compared``, a ``Refusal`` code, or ``failed`` for any other error. Failures
    are isolated per entry, and each entry publishes to its own directory. The data dictionary
    and the key columns of each unstaged source are read once and shared across entries.
    """
    spark = settings.catalog.spark
    entries = list(registry.entries())
    # Comparison names cannot contain "+", so this path cannot collide with a run directory.
    output_dir = f"{settings.output_root}/+{run_folder('overview', run_id)}"
    valid_entries = [entry for entry in entries if not parse_entry(*entry).faults]
    shared_settings = replace(
        settings,
        catalog=settings.catalog.with_keys_of(
            starmap(ComparisonDefinition.from_yaml, valid_entries)
        ),
        censuses=None if settings.stage_sources else KeyStatsCache(),
    )
    outcomes = parallel_map(
        spark,
        lambda entry: _try_run_entry(*entry, run_id, shared_settings),
        entries,
        max_workers,
    )
    return export(
        create_local_df(spark, outcomes, _OVERVIEW_SCHEMA), output_dir, "outcomes"
    )


def _try_run_entry(
    name: str, entry_yaml: str | None, run_id: str, settings: RunSettings
) -> Outcome:
    try:
        definition = ComparisonDefinition.from_yaml(name, entry_yaml)
        metrics = ComparisonRun(definition, run_id, settings).execute().figures
    except Refusal as error:
        return Outcome(name, error.outcome, message=str(error))
    except Exception as error:
        # The error message may contain a connection URL, so only write it to the log.
        log.exception("comparison %s failed", name)
        return Outcome(name, FAILED, message=f"{type(error).__name__}; see the log")
    metric_names = ("exact_matches", "changed_rows", "left_only", "right_only", "state")
    return Outcome(
        name, COMPARED, *(metrics[metric_name] for metric_name in metric_names)
    )
