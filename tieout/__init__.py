"""Key-based table reconciliation on Apache Spark: find and explain differences between two tables."""

from tieout.errors import Refusal
from tieout.operators.comparison import Comparison
from tieout.operators.pairing import compare, compare_despite_repeats
from tieout.plans.definition import ComparisonDefinition, ReportOptions, Rules, Source
from tieout.plans.registry import Registry
from tieout.reports.spreadsheets import export_csv
from tieout.runs.overview import run_registry
from tieout.session import start_session
from tieout.sources.catalog import Catalog
from tieout.storage.scratch import scratch_scope
from tieout.storage.table import StoredTable

__all__ = [
    "Catalog",
    "Comparison",
    "ComparisonDefinition",
    "Refusal",
    "Registry",
    "ReportOptions",
    "Rules",
    "Source",
    "StoredTable",
    "compare",
    "compare_despite_repeats",
    "export_csv",
    "run_registry",
    "scratch_scope",
    "start_session",
]
