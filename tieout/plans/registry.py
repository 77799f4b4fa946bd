"""Registry of named comparison definitions, backed by a table or a single YAML file."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import yaml
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tieout.errors import InvalidDefinition, UnknownComparison
from tieout.frames import create_local_df
from tieout.plans import entry
from tieout.plans.definition import SIDES, ComparisonDefinition
from tieout.plans.entry import validate_name, parse_entry
from tieout.storage.files import Location

# Pickle the module by value so executors can parse entries without this package installed.
cloudpickle.register_pickle_by_value(entry)

_SOURCE_FIELDS = ("connection", "schema", "table")
_PARSED_ENTRY_SCHEMA = """
    comparison_name string,
    faults map<string, string>,
    description string,
    left struct<connection: string, schema: string, table: string>,
    right struct<connection: string, schema: string, table: string>,
    primary_key array<string>,
    exclude_columns array<string>,
    rules struct<trim_strings: boolean, case_sensitive: boolean, numeric_tolerance: double>,
    report struct<detail_row_limit: bigint>
"""


class Registry:
    """Comparison definitions stored in a table of ``comparison_name`` and ``entry_yaml``.

    Entries are parsed independently, so an invalid entry does not prevent others from loading.
    """

    def __init__(self, table: DataFrame):
        self.table = table.select("comparison_name", "entry_yaml")

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> Registry:
        """Load a registry from a YAML file that maps names to entries under ``comparisons``."""
        try:
            rows = _split_yaml_entries(Location(spark, path).read_text())
        except (yaml.YAMLError, ValueError) as error:
            raise InvalidDefinition({"comparisons": f"{path}: {error}"}) from error
        return cls(
            create_local_df(spark, rows, "comparison_name string, entry_yaml string")
        )

    def load(self, name: str) -> ComparisonDefinition:
        """Load the definition for ``name``, validating the name before reading the table."""
        if errors := validate_name(name):
            raise InvalidDefinition(errors)
        row = self.table.where(F.col("comparison_name") == name).first()
        if row is None:
            raise UnknownComparison(f"the registry has no comparison {name!r}")
        return ComparisonDefinition.from_yaml(name, row.entry_yaml)

    def entries(self) -> Iterator[tuple[str, str | None]]:
        """Iterate over (name, YAML) pairs, for callers that start one run per entry."""
        return (tuple(row) for row in self.table.toLocalIterator())

    def definitions(self) -> DataFrame:
        """Return one typed row per valid entry, with defaults applied."""
        source_cols = [
            F.col(side)[field].alias(f"{side}_{field}")
            for side in SIDES
            for field in _SOURCE_FIELDS
        ]
        setting_cols = ["primary_key", "exclude_columns", "rules.*", "report.*"]
        valid_df = self._parsed().where(F.size("faults") == 0)
        return valid_df.select(
            "comparison_name", "description", *source_cols, *setting_cols
        )

    def faults(self) -> DataFrame:
        """Return one row per entry and invalid field, with its validation error message."""
        error_cols = F.explode("faults").alias("field_path", "message")
        return self._parsed().select("comparison_name", error_cols)

    def _parsed(self) -> DataFrame:
        """Parse the entries in Python workers, since Spark has no YAML reader."""
        schema = StructType.fromDDL(_PARSED_ENTRY_SCHEMA)
        arrow_schema = to_arrow_schema(schema)

        def parse_row(comparison_name: str, entry_yaml: str | None) -> dict:
            settings, errors = parse_entry(comparison_name, entry_yaml)
            valid_settings = {} if errors else settings
            return {
                "comparison_name": comparison_name,
                "faults": errors,
                **valid_settings,
            }

        def parse_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [parse_row(**row) for row in batch.to_pylist()]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

        return self.table.mapInArrow(parse_batches, schema)


def _split_yaml_entries(registry_yaml: str) -> list[tuple[str, str]]:
    """Split a registry document into (name, YAML) pairs, preserving names as written.

    Values are not deserialized here, so an invalid value only affects its own entry.
    """
    document = yaml.compose(registry_yaml, yaml.SafeLoader)
    sections = document.value if isinstance(document, yaml.MappingNode) else []
    entries = next((node for key, node in sections if key.value == "comparisons"), None)
    if not isinstance(entries, yaml.MappingNode):
        raise ValueError("there is no mapping under 'comparisons'")
    rows = [(str(key.value), yaml.serialize(node)) for key, node in entries.value]
    for name, count in Counter(name for name, _ in rows).items():
        if count > 1:
            raise ValueError(f"the registry defines {name!r} {count} times")
    return rows
