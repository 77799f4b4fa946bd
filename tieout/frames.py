"""Small helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tieout.functions.columns import all_of, named


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, e.g. of settings or totals, readable without a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by position, as a balanced tree to avoid analyzing a deeply nested plan."""
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).union(union_all(dfs[middle:]))


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join, keeping one copy of the join keys in ``on``."""
    key_aliases = {name: f"_tieout_on_{index}" for index, name in enumerate(on)}
    condition = all_of(
        named(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    )
    return left_df.join(right_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def unpivot(
    df: DataFrame, structs: Iterable[Column], keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Explode each row into one row per non-null struct in ``structs``.

    The result has the ``keep`` columns, then the struct's fields. Nulls are dropped after the
    explode, because filtering the array would disable whole-stage code generation.
    """
    record_col = "_tieout_record"
    exploded_df = df.select(*keep, F.explode(F.array(*structs)).alias(record_col))
    return (
        exploded_df.where(F.isnotnull(record_col))
        .select("*", f"{record_col}.*")
        .drop(record_col)
    )
