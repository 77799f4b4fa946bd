"""Resolve connection IDs to connections. Comparison definitions store only the IDs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import chain
from typing import Any, Protocol

import yaml
from pyspark.sql import DataFrame, SparkSession

from tieout.errors import KeyMismatch, NoKey, UnknownSource
from tieout.plans.definition import ComparisonDefinition, Source
from tieout.session import parallel_map
from tieout.sources.dictionary import DataDictionary, KnownKeys
from tieout.sources.jdbc import JdbcConnection
from tieout.sources.staging import widen_types, normalize_nulls
from tieout.storage.files import Location


class Connection(Protocol):
    """Interface for reading sources. Implement it to support a new source system."""

    def read(
        self, spark: SparkSession, source: Source, key: Sequence[str] = ()
    ) -> DataFrame:
        """Read the full table. ``key`` may be used to partition the read."""

    def declared_key(self, spark: SparkSession, source: Source) -> tuple[str, ...]:
        """Return the table's primary key columns in order, or an empty tuple if it has none."""


@dataclass(frozen=True)
class SnapshotConnection:
    """Connection to a file-based database snapshot. Provides no primary key metadata.

    ``tables`` maps case-insensitive ``SCHEMA.TABLE`` names to paths. ``format`` and ``options``
    are passed to ``spark.read``.
    """

    tables: Mapping[str, str]
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(
        self, spark: SparkSession, source: Source, key: Sequence[str] = ()
    ) -> DataFrame:
        paths = {name.upper(): path for name, path in self.tables.items()}
        if str(source).upper() not in paths:
            raise UnknownSource(
                f"connection {source.connection!r} has no table {source}"
            )
        return spark.read.load(paths[str(source).upper()], self.format, **self.options)

    def declared_key(self, spark: SparkSession, source: Source) -> tuple[str, ...]:
        return ()


@dataclass(frozen=True)
class WarehouseConnection:
    """Connection to the tables and views in a Spark catalog. Provides no primary key metadata."""

    catalog: str = "spark_catalog"

    def read(
        self, spark: SparkSession, source: Source, key: Sequence[str] = ()
    ) -> DataFrame:
        parts = (self.catalog, source.schema, source.table)
        qualified_name = ".".join(
            "`{}`".format(part.replace("`", "``")) for part in parts
        )
        if not spark.catalog.tableExists(qualified_name):
            raise UnknownSource(
                f"connection {source.connection!r} has no table {source}"
            )
        return spark.table(qualified_name)

    def declared_key(self, spark: SparkSession, source: Source) -> tuple[str, ...]:
        return ()


@dataclass(frozen=True)
class Catalog:
    """Connections available to runs, keyed by ID, with options for normalizing their tables.

    ``lower_case_names`` lowercases column names in both sources and definitions, for comparing
    a database with uppercase names against a lowercase copy. ``empty_as_null`` treats empty
    strings as null. ``widen_types`` casts mismatched columns to a common type where lossless.
    ``numbers_by_value`` compares across any numeric types, such as integers and doubles.
    ``dictionary`` is the fallback for primary keys that the connections do not provide.
    """

    spark: SparkSession
    connections: Mapping[str, Connection]
    lower_case_names: bool = False
    empty_as_null: bool = False
    widen_types: bool = False
    numbers_by_value: bool = False
    dictionary: DataDictionary | KnownKeys | None = None

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> Catalog:
        """Load ``connections`` by ID and the catalog options from a YAML file. See the README."""
        settings = yaml.safe_load(Location(spark, path).read_text())
        connection_confs = settings.pop("connections")
        connections = {
            name: _make_connection(**conf) for name, conf in connection_confs.items()
        }
        if paths := settings.get("dictionary"):
            dictionary_dfs = {
                table: spark.read.parquet(path) for table, path in paths.items()
            }
            settings["dictionary"] = DataDictionary(**dictionary_dfs)
        return cls(spark, connections, **settings)

    def declared_key(self, source: Source) -> tuple[str, ...]:
        """Return the source's primary key columns in order, or an empty tuple if it has none."""
        if self.dictionary is None:
            return self._connection(source).declared_key(self.spark, source)
        connection = self.connections.get(source.connection)
        primary_key = connection.declared_key(self.spark, source) if connection else ()
        return primary_key or self.dictionary.declared_key(source)

    def with_keys_of(self, definitions: Iterable[ComparisonDefinition]) -> Catalog:
        """Return a catalog with the primary keys for ``definitions`` prefetched in one pass."""
        if not isinstance(self.dictionary, DataDictionary):
            return self
        unresolved_pairs = [
            (defn.left, defn.right) for defn in definitions if not defn.primary_key
        ]
        return replace(
            self, dictionary=self.dictionary.look_up(chain(*unresolved_pairs))
        )

    def resolve_key(self, definition: ComparisonDefinition) -> ComparisonDefinition:
        """Resolve the primary key. If none is configured, both sources must declare the same one."""
        if definition.primary_key:
            return definition
        sources = (definition.left, definition.right)
        left_key, right_key = parallel_map(self.spark, self.declared_key, sources)
        if not left_key:
            raise NoKey(f"{definition.left} declares no key; configure a primary_key")
        if left_key != right_key:
            declared_keys = f"({', '.join(left_key)}) against ({', '.join(right_key)})"
            raise KeyMismatch(
                f"the sources declare {declared_keys}; configure a primary_key"
            )
        return replace(definition, primary_key=left_key)

    def read_pair(
        self, definition: ComparisonDefinition
    ) -> tuple[DataFrame, DataFrame]:
        """Return the left and right sources as lazily evaluated DataFrames."""
        left_df, right_df = parallel_map(
            self.spark,
            lambda source: self._read(source, definition.primary_key),
            (definition.left, definition.right),
        )
        return (
            widen_types(left_df, right_df) if self.widen_types else (left_df, right_df)
        )

    def spelled_as_read(self, definition: ComparisonDefinition) -> ComparisonDefinition:
        """Return the definition with column name casing normalized to match ``read_pair``."""
        if not self.lower_case_names:
            return definition
        return replace(
            definition,
            primary_key=tuple(name.lower() for name in definition.primary_key),
            exclude_columns=tuple(name.lower() for name in definition.exclude_columns),
        )

    def _read(self, source: Source, key: Sequence[str]) -> DataFrame:
        df = self._connection(source).read(self.spark, source, key)
        if self.lower_case_names:
            df = df.toDF(*[name.lower() for name in df.columns])
        return normalize_nulls(df, nan=False, empty_text=self.empty_as_null)

    def _connection(self, source: Source) -> Connection:
        if source.connection not in self.connections:
            raise UnknownSource(f"no connection has the id {source.connection!r}")
        return self.connections[source.connection]


def _make_connection(kind: str, **settings: Any) -> Connection:
    factories = {
        "jdbc": JdbcConnection.from_settings,
        "snapshot": SnapshotConnection,
        "warehouse": WarehouseConnection,
    }
    if kind not in factories:
        raise ValueError(
            f"a connection's kind is one of {', '.join(factories)}, not {kind!r}"
        )
    return factories[kind](**settings)
