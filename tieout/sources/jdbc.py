"""JDBC sources: parallel reads partitioned by key range, and primary key lookup from metadata."""

from __future__ import annotations

import logging
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from itertools import pairwise
from math import ceil
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructType,
)

from tieout.functions.columns import named
from tieout.functions.values import TIMESTAMP_TYPES
from tieout.plans.definition import Source

CHUNK_ROWS = 100_000
# The default port of an Oracle listener.
LISTENER_PORT = 1521

_ADDRESS_PARTS = ("dsn", "host", "port", "service_name")
# Key types that can be rendered as SQL literals. A literal that does not round-trip exactly only
# shifts a partition boundary, since adjacent ranges share the same literal.
_PARTITIONABLE_TYPES = (
    NumericType,
    StringType,
    BinaryType,
    BooleanType,
    DateType,
    *TIMESTAMP_TYPES,
)
# Binary literal templates by JDBC URL prefix, for databases without the standard X'...' syntax.
_BINARY_LITERALS = {
    "jdbc:oracle:": "HEXTORAW('{}')",
    "jdbc:postgresql:": "decode('{}', 'hex')",
    "jdbc:sqlserver:": "0x{}",
}

log = logging.getLogger(__name__)


def quote(identifier: str) -> str:
    """Quote a name as a standard SQL delimited identifier."""
    return '"{}"'.format(identifier.replace('"', '""'))


def oracle_url(
    *,
    dsn: str | None = None,
    host: str | None = None,
    port: int | None = None,
    service_name: str | None = None,
) -> str:
    """Build an Oracle JDBC URL from a full DSN, or from a host and service name."""
    if not dsn and not (host and service_name):
        raise ValueError(
            "a database connection needs a url, a dsn, or a host and a service_name"
        )
    return "jdbc:oracle:thin:@" + (
        dsn or f"//{host}:{port or LISTENER_PORT}/{service_name}"
    )


@dataclass(frozen=True)
class JdbcConnection:
    """A JDBC connection. The URL and ``properties`` (user, password, Spark JDBC options) are never
    displayed or persisted. ``from_env`` maps additional properties to the environment variables
    that hold their values, which keeps secrets out of settings files.

    Tables are partitioned into key ranges of ``chunk_rows`` rows and read in parallel, using at
    most ``max_connections`` concurrent connections. ``max_ranges`` caps the number of ranges by
    making them larger; the fetch size remains ``chunk_rows``. Schema and table names are tried as
    given, then in upper and lower case.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    from_env: Mapping[str, str] = field(default_factory=dict)
    chunk_rows: int = CHUNK_ROWS
    max_ranges: int | None = None
    max_connections: int = 32

    @classmethod
    def from_settings(cls, url: str | None = None, **settings: Any) -> JdbcConnection:
        """Create a connection from settings, given a ``url`` or the ``oracle_url`` arguments."""
        address = {part: settings.pop(part, None) for part in _ADDRESS_PARTS}
        return cls(url or oracle_url(**address), **settings)

    def all_properties(self) -> dict[str, str]:
        """Return all properties. Secrets are resolved lazily, so unused connections need none."""
        if missing_vars := [
            name for name in self.from_env.values() if name not in os.environ
        ]:
            raise LookupError(f"set the environment variable {', '.join(missing_vars)}")
        secrets = {name: os.environ[env_var] for name, env_var in self.from_env.items()}
        return {name: str(value) for name, value in self.properties.items()} | secrets

    def read(
        self, spark: SparkSession, source: Source, key: Sequence[str] = ()
    ) -> DataFrame:
        """Read the full table, preserving its schema even if it is empty."""
        source, table_df = self._find(spark, source)
        table = _qualified_table_name(source)
        columns = _partition_columns(table_df.schema, key)
        if not columns:
            log.warning(
                "%s has no key to be cut by, so one task reads all of it", source
            )
            return table_df
        if not (boundaries := self._range_starts(spark, table, columns)):
            return table_df
        predicates = key_range_predicates(columns, boundaries, self.url)
        return self._select(spark, table, predicates).coalesce(self.max_connections)

    def declared_key(self, spark: SparkSession, source: Source) -> tuple[str, ...]:
        """Return the table's primary key columns, in key order, from the database metadata."""
        # Resolving the table also makes Spark register the JDBC driver.
        source, _ = self._find(spark, source)
        java = spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.all_properties().items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            result_set = connection.getMetaData().getPrimaryKeys(
                None, source.schema, source.table
            )
            columns_by_seq = {}
            while result_set.next():
                columns_by_seq[result_set.getInt("KEY_SEQ")] = result_set.getString(
                    "COLUMN_NAME"
                )
            result_set.close()
        finally:
            connection.close()
        return tuple(columns_by_seq[seq] for seq in sorted(columns_by_seq))

    def _find(self, spark: SparkSession, source: Source) -> tuple[Source, DataFrame]:
        """Return the source, with its names in the database's case, and its DataFrame.

        If every variant fails, raise the error for the original name.
        """
        errors = []
        for convert_case in (str, str.upper, str.lower):
            candidate = Source(
                source.connection,
                convert_case(source.schema),
                convert_case(source.table),
            )
            try:
                return candidate, self._select(spark, _qualified_table_name(candidate))
            except (Py4JJavaError, PySparkException) as error:
                errors.append(error)
        raise errors[0]

    def _select(
        self, spark: SparkSession, relation: str, predicates: list[str] | None = None
    ) -> DataFrame:
        options = {"fetchsize": str(self.chunk_rows), "preferTimestampNTZ": "true"}
        options |= self.all_properties()
        return spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=options
        )

    def _range_starts(
        self, spark: SparkSession, table: str, columns: list[str]
    ) -> list[tuple]:
        """Return every n-th key, in the database's sort order, as partition boundaries.

        Spark's built-in partitioning uses equal strides between the minimum and maximum key, which
        causes skew when keys are clustered. Partitioning by row number avoids this.
        """
        from_clause = f"{table} WHERE {_not_null_predicate(columns)}"
        count_df = self._select(
            spark, f"(SELECT COUNT(*) AS n FROM {from_clause}) counted"
        )
        row_count = int(count_df.first()[0])
        step = max(
            self.chunk_rows, ceil(row_count / self.max_ranges) if self.max_ranges else 0
        )
        if row_count <= step:
            return []
        key = ", ".join(map(quote, columns))
        keys_sql = f"SELECT {key} FROM {from_clause}"
        # Derby's ROW_NUMBER() can only be ordered through a sorted subquery.
        window_order = f"ORDER BY {key}"
        subquery_order = ""
        if self.url.startswith("jdbc:derby:"):
            window_order, subquery_order = subquery_order, window_order
        row_num = quote("tieout_place")
        numbered_sql = f"SELECT {key}, ROW_NUMBER() OVER ({window_order}) AS {row_num} FROM ({keys_sql} {subquery_order}) k"
        is_boundary = f"{row_num} > 1 AND MOD({row_num} - 1, {step}) = 0"
        boundaries_df = self._select(
            spark, f"(SELECT * FROM ({numbered_sql}) n WHERE {is_boundary}) starts"
        )
        boundary_rows = boundaries_df.select(
            "tieout_place", *map(named, columns)
        ).collect()
        return list(dict.fromkeys(tuple(row[1:]) for row in sorted(boundary_rows)))


def key_range_predicates(
    columns: Sequence[str], boundaries: Sequence[tuple], url: str = ""
) -> list[str]:
    """Build partition predicates from ascending key boundaries, in the SQL dialect of ``url``.

    Each row matches exactly one predicate.
    """
    not_null = _not_null_predicate(columns)
    bounds = [
        None,
        *([_sql_literal(value, url) for value in key] for key in boundaries),
        None,
    ]
    predicates = []
    for start, end in pairwise(bounds):
        conditions = (
            [_lexicographic_predicate(columns, start, ">", ">=")] if start else []
        )
        conditions += [_lexicographic_predicate(columns, end, "<", "<")] if end else []
        predicates.append(" AND ".join([not_null, *conditions]))
    return [*predicates, f"NOT ({not_null})"]


def _partition_columns(schema: StructType, key: Sequence[str]) -> list[str]:
    """Return the leading key columns usable for partitioning, with names in the database's case."""
    fields_by_name = {f.name.lower(): f for f in schema} | {f.name: f for f in schema}
    columns = []
    for name in dict.fromkeys(key):
        key_field = fields_by_name.get(name) or fields_by_name.get(name.lower())
        if key_field is None or not isinstance(
            key_field.dataType, _PARTITIONABLE_TYPES
        ):
            break
        columns.append(key_field.name)
    return columns


def _lexicographic_predicate(
    columns: Sequence[str], literals: Sequence[str], strict_op: str, final_op: str
) -> str:
    """Build a lexicographic comparison, bounding the leading column so an index can be used."""
    column, value = quote(columns[0]), literals[0]
    if len(literals) == 1:
        return f"{column} {final_op} {value}"
    rest = _lexicographic_predicate(columns[1:], literals[1:], strict_op, final_op)
    return f"{column} {strict_op}= {value} AND ({column} {strict_op} {value} OR {rest})"


def _sql_literal(value: object, url: str) -> str:
    """Render a SQL literal. Dates and timestamps use JDBC escapes, which the driver translates."""
    if isinstance(value, str):
        return "'{}'".format(value.replace("'", "''"))
    if isinstance(value, (bytes, bytearray)):
        templates = (
            fmt for prefix, fmt in _BINARY_LITERALS.items() if url.startswith(prefix)
        )
        return next(templates, "X'{}'").format(value.hex())
    if isinstance(value, datetime):
        return f"{{ts '{value.isoformat(' ')}'}}"
    if isinstance(value, date):
        return f"{{d '{value.isoformat()}'}}"
    if isinstance(value, float):
        return f"{value:.17e}"
    return str(value) if isinstance(value, int) else f"{value:f}"


def _not_null_predicate(columns: Sequence[str]) -> str:
    return " AND ".join(f"{quote(column)} IS NOT NULL" for column in columns)


def _qualified_table_name(source: Source) -> str:
    return f"{quote(source.schema)}.{quote(source.table)}"
