"""Classify the columns of two tables as join keys, compared columns or skipped columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, NumericType, StructType

from tieout.errors import KeyMissing, NoKey, NotCompared, TypeMismatch
from tieout.frames import create_local_df
from tieout.functions.values import find_lossless_common_type
from tieout.plans.definition import SIDES, ComparisonDefinition


@dataclass(frozen=True)
class ColumnPair:
    """A column's metadata on both sides. Position and type are None where the column is missing.

    ``slot`` is the column's index across both schemas. Joins use slot-based aliases, so source
    column names never collide with helper columns or need quoting.
    """

    name: str
    slot: int
    left_position: int | None
    right_position: int | None
    left_type: DataType | None
    right_type: DataType | None
    in_key: bool
    excluded: bool
    numbers_by_value: bool = False

    @property
    def data_type(self) -> DataType:
        return self.right_type if self.left_type is None else self.left_type

    def type_on(self, side: str) -> DataType | None:
        return self.left_type if side == "left" else self.right_type

    @property
    def type_names(self) -> tuple[str | None, ...]:
        """Both types as simple strings, which omit the nullability of nested fields."""
        types = (self.left_type, self.right_type)
        return tuple(None if dtype is None else dtype.simpleString() for dtype in types)

    @property
    def types_agree(self) -> bool:
        return len(set(self.type_names)) == 1

    @property
    def is_retyped(self) -> bool:
        """Whether differing numeric types are compared by value. Keys need a lossless common type."""
        types = self.left_type, self.right_type
        both_numeric = all(isinstance(dtype, NumericType) for dtype in types)
        if not self.numbers_by_value or self.types_agree or not both_numeric:
            return False
        return not self.in_key or find_lossless_common_type(*types) is not None

    @property
    def role(self) -> str:
        """The first applicable role: key, left_only, right_only, excluded, type_mismatch or compared."""
        if self.in_key:
            return "key"
        if self.right_type is None:
            return "left_only"
        if self.left_type is None:
            return "right_only"
        if self.excluded:
            return "excluded"
        return "compared" if self.types_agree or self.is_retyped else "type_mismatch"


class Layout:
    """The columns of two schemas, matched by exact name, with left columns first in schema order.

    Raises if the key is empty or a key column is missing from either side. With
    ``numbers_by_value``, columns of different numeric types can be used as join keys and compared.
    """

    def __init__(
        self,
        left: StructType,
        right: StructType,
        definition: ComparisonDefinition,
        numbers_by_value: bool = False,
    ):
        require_key(left, right, definition)
        self.key = list(dict.fromkeys(definition.primary_key))
        self.names = {"left": left.names, "right": right.names}
        left_fields = _positions_and_types(left)
        right_fields = _positions_and_types(right)
        self._columns = {}
        for slot, name in enumerate(dict.fromkeys(left.names + right.names)):
            left_position, left_type = left_fields.get(name, (None, None))
            right_position, right_type = right_fields.get(name, (None, None))
            self._columns[name] = ColumnPair(
                name,
                slot,
                left_position,
                right_position,
                left_type,
                right_type,
                in_key=name in self.key,
                excluded=name in definition.exclude_columns,
                numbers_by_value=numbers_by_value,
            )
        self.compared = [
            name for name, pair in self._columns.items() if pair.role == "compared"
        ]

    def __getitem__(self, name: str) -> ColumnPair:
        if name not in self._columns:
            raise NotCompared(f"neither side has a column {name!r}")
        return self._columns[name]

    def skipped(self) -> list[ColumnPair]:
        """Return the columns that are neither part of the key nor compared."""
        return [
            pair
            for pair in self._columns.values()
            if pair.role not in ("key", "compared")
        ]

    def value_names(self, side: str) -> list[str]:
        """Return one side's non-key column names in schema order."""
        return [name for name in self.names[side] if name not in self.key]

    def require_compared(self, name: str) -> None:
        """Raise ``NotCompared`` unless the column's role is ``compared``."""
        if (role := self[name].role) != "compared":
            raise NotCompared(f"column {name!r} is not compared; its role is {role}")

    def require_like_types(self) -> None:
        """Raise ``TypeMismatch`` if a key column or a column to compare has incompatible types.

        This avoids implicit casts, which can fail on malformed values or hide real differences.
        """
        mismatches = [
            f"{pair.name} ({' against '.join(pair.type_names)})"
            for pair in self._columns.values()
            if pair.role in ("key", "type_mismatch")
            and not (pair.types_agree or pair.is_retyped)
        ]
        if mismatches:
            raise TypeMismatch(
                f"align or exclude the columns of unlike types: {', '.join(mismatches)}"
            )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per column, with its role and its position and type on each side."""
        return create_local_df(
            spark,
            [
                (
                    pair.name,
                    pair.left_position,
                    pair.right_position,
                    *pair.type_names,
                    pair.role,
                )
                for pair in self._columns.values()
            ],
            "column_name string, left_position int, right_position int,"
            " left_type string, right_type string, column_role string",
        )


def require_key(
    left: StructType, right: StructType, definition: ComparisonDefinition
) -> None:
    """Raise if the key is empty or a key column is missing from either schema. Reads no data."""
    if not definition.primary_key:
        raise NoKey(f"comparison {definition.name!r} has an empty primary_key")
    for side, schema in zip(SIDES, (left, right)):
        if missing := [
            name for name in definition.primary_key if name not in schema.names
        ]:
            raise KeyMissing(f"the {side} side lacks key column {', '.join(missing)}")


def _positions_and_types(schema: StructType) -> dict[str, tuple[int, DataType]]:
    return {
        field.name: (position, field.dataType)
        for position, field in enumerate(schema, 1)
    }
