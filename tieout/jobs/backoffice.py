"""Back-office tables and their comparison definitions.

Left is the live system and right is its replica. Each table is ``<data_dir>/<name>.parquet``:

    crm_left, crm_right         customer master, key customer_id
    lines_left, lines_right     order lines, key (order_id, line_number)
    ledger_left, ledger_right   posting views; (book, doc_no) may be duplicated or null
    crm_feed                    changes to both customer masters since their snapshots
    crm_extract                 a third copy of the customer master, exported as text
    dict_constraints, dict_cons_columns     both databases' constraint dictionaries
    comparison_registry         named comparison definitions
    run_requests                triggers that request a run
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tieout.feeds.versions import ReplicatedTable
from tieout.operators.comparison import Comparison
from tieout.operators.pairing import compare
from tieout.plans.definition import SIDES, ComparisonDefinition, Rules, Source
from tieout.plans.registry import Registry
from tieout.session import parallel_map
from tieout.sources.catalog import Catalog, SnapshotConnection
from tieout.sources.dictionary import DataDictionary
from tieout.sources.extract import RecordFormat
from tieout.storage.scratch import new_scratch_folder

CONNECTIONS = {"left": "erp_left", "right": "erp_right"}
SCHEMA = "BACKOFFICE"
# Used when no run ID is given. Identifies the manual run after the snapshots were taken.
DEFAULT_RUN_ID = "manual: 2025-07-01T02:00"


def _make_definition(table: str, **settings: object) -> ComparisonDefinition:
    sources = (Source(CONNECTIONS[side], SCHEMA, table.upper()) for side in SIDES)
    return ComparisonDefinition(table, *sources, **settings)


CRM = _make_definition(
    "crm",
    description="Customer master against its copy",
    primary_key=("customer_id",),
    exclude_columns=("last_updated_at", "fax"),
    rules=Rules(case_sensitive=False, numeric_tolerance=0.0001),
)
LINES = _make_definition(
    "lines",
    description="Order lines against their copy",
    primary_key=("order_id", "line_number"),
)
LEDGER_DEFINITION = _make_definition(
    "ledger",
    description="Posting views by business key",
    primary_key=("book", "doc_no"),
)

# The customer columns in the change feed, and the columns used to match a change to its replay.
FEED_VALUE_COLUMNS = ("full_name", "account_status", "balance")
REPLAY_MATCH_COLUMNS = ("customer_id", "op", "balance")

EXTRACT_FORMAT = RecordFormat(
    """customer_id bigint, full_name string, account_status string, credit_limit decimal(14,2),
    opened_on date""",
    required=("customer_id",),
)


@dataclass(frozen=True)
class BackOffice:
    """Provides access to the back-office snapshots in ``data_dir``."""

    spark: SparkSession
    data_dir: str

    def path(self, table: str) -> str:
        return f"{str(self.data_dir).rstrip('/')}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def sides(self, definition: ComparisonDefinition) -> list[DataFrame]:
        """Read the left and right tables of ``CRM``, ``LINES`` or ``LEDGER_DEFINITION``."""
        table_names = [f"{definition.left.table.lower()}_{side}" for side in SIDES]
        return parallel_map(self.spark, self.table, table_names)

    def compare(self, definition: ComparisonDefinition) -> Comparison:
        """Compare ``CRM`` or ``LINES``, whose primary keys are enforced in both databases."""
        return compare(*self.sides(definition), definition, enforced_key=True)

    def replicated_customers(self) -> ReplicatedTable:
        """Return both customer masters, to be compared on the change feed's columns."""
        return ReplicatedTable(*self.sides(CRM), CRM.primary_key, FEED_VALUE_COLUMNS)

    def registry(self) -> Registry:
        return Registry(self.table("comparison_registry"))

    def dictionary(self) -> DataDictionary:
        table_names = ["dict_constraints", "dict_cons_columns"]
        return DataDictionary(*parallel_map(self.spark, self.table, table_names))

    def catalog(self) -> Catalog:
        """Build a catalog of both databases by registry name. Snapshot columns are lowercase."""
        connections = {
            CONNECTIONS[side]: SnapshotConnection(
                {
                    str(definition.left): self.path(f"{definition.name}_{side}")
                    for definition in (CRM, LINES, LEDGER_DEFINITION)
                }
            )
            for side in SIDES
        }
        return Catalog(
            self.spark, connections, lower_case_names=True, dictionary=self.dictionary()
        )


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return a job's output directory, defaulting to a new scratch directory."""
    return str(output_dir or new_scratch_folder(spark, "output"))
