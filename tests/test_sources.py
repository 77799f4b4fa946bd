"""Tests for connections, key discovery, staging and extracts."""

import uuid
from dataclasses import replace
from datetime import date
from decimal import Decimal
from math import nan
from pathlib import Path

import pytest
import yaml
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, make_df
from tieout import Catalog, ComparisonDefinition, Source, compare
from tieout.errors import KeyMismatch, NoKey, UnknownSource
from tieout.jobs.backoffice import EXTRACT_FORMAT
from tieout.sources.catalog import WarehouseConnection
from tieout.sources.extract import CHUNK_SCHEMA, stage_extract
from tieout.sources.jdbc import JdbcConnection, key_range_predicates, oracle_url
from tieout.sources.staging import union_by_position, stage_batches, widen_types

# Dummy credential used only in these tests.
PASSWORD = "made-up-password"


@pytest.fixture
def database(spark):
    """Return a factory that builds an in-memory Derby database in the Spark JVM from SQL statements."""
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )

    def create_database(*statements: str) -> JdbcConnection:
        url = f"jdbc:derby:memory:db{uuid.uuid4().hex}"
        connection = java.sql.DriverManager.getConnection(f"{url};create=true")
        for statement in statements:
            connection.createStatement().execute(statement)
        connection.close()
        return JdbcConnection(url, {"user": "APP", "password": PASSWORD})

    return create_database


def between(left_table: str, right_table: str) -> ComparisonDefinition:
    left = Source("db", "APP", left_table)
    right = Source("db", "APP", right_table)
    return ComparisonDefinition("n", left, right)


def to_sql_literal(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return "NULL" if value is None else str(value)


def get_partition_sizes(df) -> list[int]:
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def test_primary_keys_are_discovered_in_order_and_must_match(spark, database):
    tables = {"BA": ", PRIMARY KEY (B, A)", "BA2": ", PRIMARY KEY (B, A)", "NONE_": ""}
    tables |= {"AB": ", PRIMARY KEY (A, B)"}
    db = database(
        *[f"CREATE TABLE {name} (A INT, B INT{key})" for name, key in tables.items()]
    )
    catalog = Catalog(spark, {"db": db})
    assert catalog.resolve_key(between("BA", "BA2")).primary_key == ("B", "A")
    configured = replace(between("BA", "AB"), primary_key=("A",))
    assert catalog.resolve_key(configured) == configured
    for right_table in ("AB", "NONE_"):
        with pytest.raises(KeyMismatch):
            catalog.resolve_key(between("BA", right_table))
    with pytest.raises(NoKey, match="APP.NONE_"):
        catalog.resolve_key(between("NONE_", "BA"))


def test_jdbc_read_returns_all_rows_in_balanced_partitions_with_skewed_keys(
    spark, database
):
    keys = [(7, f"it's {n:03}") for n in range(70)] + [
        (n**9, "x") for n in range(-10, 20)
    ]
    keys += [(None, "x"), (7, None)]
    values = ", ".join(
        f"({to_sql_literal(doc_no)}, {to_sql_literal(tag)}, 1.5)"
        for doc_no, tag in keys
    )
    table = '"my schema"."say ""hi"""'
    db = database(
        f'CREATE TABLE {table} ("doc no" BIGINT, TAG VARCHAR(9), AMOUNT DECIMAL(14,2))',
        f"INSERT INTO {table} VALUES {values}",
    )
    source = Source("db", "my schema", 'say "hi"')
    key_columns = ["doc no", "tag"]
    df = replace(db, chunk_rows=10).read(spark, source, key_columns)
    assert_rows_equal(df, [(*key, Decimal("1.5")) for key in keys])
    assert [dtype for _, dtype in df.dtypes] == ["bigint", "string", "decimal(14,2)"]
    assert sorted(get_partition_sizes(df)) == [2, *[10] * 10]
    range_capped_df = replace(db, chunk_rows=10, max_ranges=4).read(
        spark, source, key_columns
    )
    assert sorted(get_partition_sizes(range_capped_df)) == [2, *[25] * 4]
    throttled_sizes = get_partition_sizes(
        replace(db, chunk_rows=10, max_connections=3).read(spark, source, key_columns)
    )
    assert (len(throttled_sizes), sum(throttled_sizes)) == (3, len(keys))


@pytest.mark.parametrize(
    ("kind", "spelt"),
    [
        ("DATE", "DATE('2025-03-{:02}')"),
        ("TIMESTAMP", "TIMESTAMP('2025-03-29 02:30:00.0000{:02}')"),
        ("VARCHAR(2) FOR BIT DATA", "X'f0{:02}'"),
        ("DOUBLE", "0.{:02}E0"),
        ("BOOLEAN", "{} > 15"),
    ],
)
def test_jdbc_range_partitioning_supports_each_key_type(spark, database, kind, spelt):
    values = ", ".join(f"({spelt.format(n // 2 + 1)}, {n})" for n in range(60))
    insert_sql = f"INSERT INTO T VALUES {values}, (NULL, 60)"
    db = database(f"CREATE TABLE T (K {kind}, ID INT)", insert_sql)
    df = replace(db, chunk_rows=15).read(spark, Source("db", "APP", "T"), ["K", "ID"])
    assert_rows_equal(df.select("ID"), [(n,) for n in range(61)])
    assert sorted(get_partition_sizes(df)) == [1, 15, 15, 15, 15]


def test_binary_keys_use_dialect_specific_literals():
    first_predicate, *_ = key_range_predicates(
        ["K"], [(b"\x00\xff",)], oracle_url(dsn="alias")
    )
    assert first_predicate.endswith("< HEXTORAW('00ff')")


def test_table_and_key_lookup_is_case_insensitive(spark, database):
    db = database("CREATE TABLE T (ID INT PRIMARY KEY)", "INSERT INTO T VALUES (1)")
    source = Source("db", "app", "t")
    assert (
        db.declared_key(spark, source) == ("ID",)
        and db.read(spark, source, ["id"]).count() == 1
    )


def test_empty_table_preserves_schema(spark, database):
    db = database("CREATE TABLE T (ID BIGINT PRIMARY KEY, AT_ TIMESTAMP)")
    df = db.read(spark, Source("db", "APP", "T"), ["ID"])
    assert df.dtypes == [("ID", "bigint"), ("AT_", "timestamp_ntz")] and df.count() == 0


def test_oracle_url_is_built_from_dsn_or_host_and_service_name():
    assert oracle_url(host="h", service_name="s") == "jdbc:oracle:thin:@//h:1521/s"
    assert oracle_url(host="h", port=1, service_name="s") == "jdbc:oracle:thin:@//h:1/s"
    assert (
        oracle_url(dsn="alias", host="h", service_name="s") == "jdbc:oracle:thin:@alias"
    )
    with pytest.raises(ValueError, match="service_name"):
        oracle_url(host="h")


def test_example_connections_read_secrets_from_environment(spark, monkeypatch):
    monkeypatch.setenv("ERP_PASSWORD", PASSWORD)
    monkeypatch.delenv("STANDBY_PASSWORD", raising=False)
    catalog = Catalog.from_file(
        spark, str(Path(__file__).parents[1] / "examples/connections.yaml")
    )
    assert catalog.connections["erp"].all_properties() == {
        "user": "reader",
        "password": PASSWORD,
    }
    with pytest.raises(LookupError, match="STANDBY_PASSWORD"):
        catalog.connections["standby"].all_properties()
    assert catalog.connections["standby"].max_ranges == 64 and catalog.lower_case_names
    with pytest.raises(UnknownSource, match="db"):
        catalog.read_pair(between("T", "T"))


def test_warehouse_tables_are_normalized_on_read(spark):
    make_df(spark, "ID int, NAME string", (1, "")).write.saveAsTable("upper_case")
    make_df(spark, "id bigint, name string", (1, None)).write.saveAsTable("lower_case")
    options = {"lower_case_names": True, "empty_as_null": True, "widen_types": True}
    catalog = Catalog(spark, {"w": WarehouseConnection()}, **options)
    sources = [Source("w", "default", name) for name in ("upper_case", "lower_case")]
    definition = ComparisonDefinition("n", *sources, primary_key=("ID",))
    result = compare(
        *catalog.read_pair(definition), catalog.spelled_as_read(definition)
    )
    assert (
        result.layout.compared == ["name"] and result.summary().first().state == "MATCH"
    )
    with pytest.raises(UnknownSource, match="default.absent"):
        catalog.read_pair(replace(definition, right=Source("w", "default", "absent")))


def test_snapshots_use_configured_format_and_resolve_keys_from_data_dictionary(
    spark, small, tmp_path
):
    (tmp_path / "crm.csv").write_text("CUSTOMER_ID;NAME\n1;a\n")
    snapshot_config = {
        "kind": "snapshot",
        "tables": {"BACKOFFICE.CRM": str(tmp_path / "crm.csv")},
        "format": "csv",
        "options": {"header": True, "sep": ";"},
    }
    dictionary_config = {
        "constraints": f"{small.folder}/dict_constraints.parquet",
        "columns": f"{small.folder}/dict_cons_columns.parquet",
    }
    path = tmp_path / "connections.yaml"
    path.write_text(
        yaml.dump(
            {
                "connections": {"erp_left": snapshot_config},
                "dictionary": dictionary_config,
            }
        )
    )
    catalog = Catalog.from_file(spark, str(path))

    source = Source("erp_left", "backoffice", "crm")
    definition = catalog.resolve_key(ComparisonDefinition("n", source, source))
    assert definition.primary_key == ("CUSTOMER_ID",)
    assert_rows_equal(catalog.read_pair(definition)[0], [("1", "a")])
    with pytest.raises(NoKey):
        catalog.resolve_key(between("T", "T"))


def test_types_are_widened_only_when_lossless(spark):
    left = make_df(
        spark, "a int, b float, c decimal(5,2), d bigint, e date, f decimal(38,0)"
    )
    right = make_df(
        spark, "a bigint, b double, c bigint, d double, e string, f decimal(3,1)"
    )
    left, right = ([dtype for _, dtype in df.dtypes] for df in widen_types(left, right))
    assert left == [
        "bigint",
        "double",
        "decimal(21,2)",
        "bigint",
        "date",
        "decimal(38,0)",
    ]
    assert right == [
        "bigint",
        "double",
        "decimal(21,2)",
        "double",
        "string",
        "decimal(3,1)",
    ]


def test_batches_are_unioned_by_position(spark):
    first_df = make_df(spark, "id bigint, `a.b` string")
    second_df = make_df(spark, "x int, y int", (1, 2))
    union_df = union_by_position([first_df, second_df, second_df])
    assert union_df.dtypes == [("id", "bigint"), ("a.b", "string")]
    assert_rows_equal(union_df, [(1, "2"), (1, "2")])
    with pytest.raises(ValueError, match="at least one batch"):
        union_by_position([])
    with pytest.raises(ValueError, match="batch 2 has 1 columns"):
        union_by_position([first_df, second_df.drop("y")])


def test_stage_batches_overwrites_existing_table(spark, tmp_path):
    stage_batches([make_df(spark, "old string", ("a",))], tmp_path)
    batches = [make_df(spark, "rate double", (nan,)), make_df(spark, "other int", (2,))]
    assert_rows_equal(stage_batches(batches, tmp_path), [(None,), (2.0,)])


def test_stage_extract_overwrites_existing_extract(spark, tmp_path):
    # Synthetic records; the last one is intentionally malformed.
    raw_lines = ["any|header", '7|"Ada" ||-1.5|2024-02-29', "8|Bo||1.|"]
    lines_df = make_df(
        spark,
        CHUNK_SCHEMA,
        *[(1, n, text, None) for n, text in enumerate(raw_lines)] * 2,
    )
    records_df, rejects_df = stage_extract(lines_df, EXTRACT_FORMAT, tmp_path)
    assert_rows_equal(
        records_df, [(1, 1, 7, '"Ada" ', None, Decimal("-1.5"), date(2024, 2, 29))]
    )
    assert_rows_equal(rejects_df, [(1, 2, raw_lines[2], "credit_limit")])
    restaged = stage_extract(lines_df.filter("record_no = 0"), EXTRACT_FORMAT, tmp_path)
    assert restaged.records.count() == restaged.rejects.count() == 0
    assert restaged.records.schema == records_df.schema
