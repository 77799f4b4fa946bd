"""The command line, for a scheduler or a person. Results go to standard output as JSON lines.

Exit status: 0 on success, 1 if differences were found and ``--fail-on-difference`` was given, and
2 if a comparison was refused or failed, or the registry has faults.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
import traceback
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from tieout.errors import Refusal, UnknownComparison
from tieout.jobs import find_jobs
from tieout.operators.status import MATCH
from tieout.plans.registry import Registry
from tieout.reports.manifest import Report
from tieout.reports.spreadsheets import export_csv
from tieout.runs.overview import COMPARED, run_registry
from tieout.runs.run import RunSettings, run_comparison
from tieout.session import start_session
from tieout.sources.catalog import Catalog
from tieout.storage.exports import export
from tieout.storage.files import Location
from tieout.storage.scratch import scratch_scope

SUCCESS, DIFFERENT, REFUSED = 0, 1, 2


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    try:
        with scratch_scope():
            return options.command(options)
    except (Refusal, UnknownComparison) as exc:
        print(f"refused: {exc.args[0]}", file=sys.stderr)
        return REFUSED
    except Exception:
        # An uncaught exception would exit with 1, which is reserved for differences found.
        traceback.print_exc()
        return REFUSED


def _build_parser() -> argparse.ArgumentParser:
    registry_parser = argparse.ArgumentParser(add_help=False)
    registry_parser.add_argument(
        "--registry", required=True, help="YAML file of named comparisons"
    )
    run_parser = argparse.ArgumentParser(add_help=False, parents=[registry_parser])
    run_parser.add_argument(
        "--connections", required=True, help="YAML file of connections by id"
    )
    run_parser.add_argument(
        "--run-id", required=True, help="names the run; reuse it to repeat"
    )
    run_parser.add_argument(
        "--output", required=True, help="root folder of the reports"
    )
    run_parser.add_argument("--workspace", help="shared root folder for staged sources")
    run_parser.add_argument(
        "--no-staging", action="store_true", help="read unchanging files in place"
    )
    mode_group = run_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--key-table", action="store_true", help="publish every key's status"
    )
    mode_group.add_argument(
        "--screen", action="store_true", help="compare row hashes first"
    )
    run_parser.add_argument(
        "--fail-on-difference", action="store_true", help="exit 1 unless MATCH"
    )

    parser = argparse.ArgumentParser(prog="tieout", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=command.__doc__)
        subparser.set_defaults(command=command)
        return subparser

    add_command("run", _run, run_parser).add_argument(
        "name", help="the comparison's name in the registry"
    )
    add_command("run-all", _run_all, run_parser)
    add_command("validate", _validate, registry_parser)
    export_parser = add_command("export", _export)
    export_parser.add_argument(
        "report", help="a run's folder, which holds its manifest.json"
    )
    export_parser.add_argument(
        "--output", required=True, help="new folder for the CSV files"
    )
    add_command("jobs", _list_jobs)
    job_parser = add_command("job", _run_job)
    job_parser.add_argument(
        "name", choices=find_jobs(), metavar="NAME", help="one of those in 'jobs'"
    )
    job_parser.add_argument(
        "--data", required=True, help="folder of the back-office tables"
    )
    job_parser.add_argument(
        "--output", required=True, help="folder for the result and the job's tables"
    )
    job_parser.add_argument(
        "--run-id", help="names the run of a job that has runs; by default the time"
    )
    job_parser.add_argument(
        "--with", dest="values", type=json.loads, default={}, help="arguments as JSON"
    )
    return parser


def _run(options: argparse.Namespace) -> int:
    """run one named comparison and print its metrics and output paths"""
    spark = start_session()
    registry = Registry.from_file(spark, options.registry)
    report = run_comparison(
        options.name, options.run_id, registry, _build_run_settings(spark, options)
    )
    print(json.dumps({**report.figures, "paths": report.paths}))
    return _get_exit_code(options, [report.figures["state"]])


def _run_all(options: argparse.Namespace) -> int:
    """run every comparison in the registry and print the overview"""
    spark = start_session()
    registry = Registry.from_file(spark, options.registry)
    outcomes = _collect_and_print(
        run_registry(registry, options.run_id, _build_run_settings(spark, options))
    )
    if any(row.outcome != COMPARED for row in outcomes):
        return REFUSED
    return _get_exit_code(options, [row.state for row in outcomes])


def _validate(options: argparse.Namespace) -> int:
    """print every validation error in the registry"""
    errors = _collect_and_print(
        Registry.from_file(start_session(), options.registry).faults()
    )
    return REFUSED if errors else SUCCESS


def _export(options: argparse.Namespace) -> int:
    """write a published report's sheets as CSV files for a spreadsheet"""
    report = Report.find(Location(start_session(), options.report))
    if report is None:
        raise Refusal(f"{options.report} holds no published report")
    print(json.dumps(export_csv(report, options.output)))
    return SUCCESS


def _list_jobs(_: argparse.Namespace) -> int:
    """list the built-in jobs"""
    for name, job in find_jobs().items():
        print(f"{name:32}{job.__doc__.splitlines()[0]}")
    return SUCCESS


def _run_job(options: argparse.Namespace) -> int:
    """run a built-in job and store its result"""
    spark = start_session()
    job = find_jobs()[options.name]
    parameters = inspect.signature(job).parameters
    if "output_dir" in parameters:
        job = partial(job, output_dir=f"{options.output}/tables")
    if "run_id" in parameters:
        started_at = datetime.now(timezone.utc)
        job = partial(job, run_id=options.run_id or f"{started_at:%Y-%m-%dT%H%M%S.%fZ}")
    export(job(spark, options.data, **options.values), options.output, "result")
    print(json.dumps({"result": f"{options.output}/result"}))
    return SUCCESS


def _build_run_settings(
    spark: SparkSession, options: argparse.Namespace
) -> RunSettings:
    return RunSettings(
        Catalog.from_file(spark, options.connections),
        options.output,
        options.workspace,
        stage_sources=not options.no_staging,
        key_table=options.key_table,
        screen=options.screen,
    )


def _collect_and_print(df: DataFrame) -> list[Row]:
    """Collect, print and return the rows. Expects only a few rows per registry entry."""
    rows = sorted(df.collect(), key=lambda row: row.comparison_name)
    for row in rows:
        print(json.dumps(row.asDict()))
    return rows


def _get_exit_code(options: argparse.Namespace, states: list[str]) -> int:
    has_differences = any(state != MATCH for state in states)
    return DIFFERENT if has_differences and options.fail_on_difference else SUCCESS
