"""Column expressions for comparing, hashing and formatting values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from decimal import ROUND_FLOOR, Context, Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NumericType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from tieout.functions.columns import named
from tieout.functions.text import fold_case, strip_spaces
from tieout.functions.times import format_timestamp
from tieout.plans.definition import Rules

FLOATING_TYPES = (FloatType, DoubleType)
TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)
NESTED_TYPES = (ArrayType, MapType, StructType)
MAX_DECIMAL_PRECISION = 38
# The decimal precision needed to represent any value of each integer type.
_INTEGER_DIGITS = {ByteType: 3, ShortType: 5, IntegerType: 10, LongType: 19}

# Rules under which only identical values match.
EXACT_MATCH_RULES = Rules(trim_strings=False)

# Spark's defaults would omit null fields and truncate timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def null_if_nan(number: Column) -> Column:
    """Replace NaN with null, leaving infinities and zeros unchanged."""
    return F.when(~F.isnan(number), number)


def canonicalize(value: Column, data_type: DataType, rules: Rules) -> Column:
    """Normalize a value so that values equivalent under the text rules compare equal."""
    if isinstance(data_type, StringType):
        # A column's own collation could hide differences that the rules should detect.
        value = (
            value
            if data_type.isUTF8BinaryCollation()
            else F.collate(value, "UTF8_BINARY")
        )
        value = strip_spaces(value) if rules.trim_strings else value
        return value if rules.case_sensitive else fold_case(value)
    return _make_comparable(value, data_type)


def values_differ(
    left: Column, right: Column, data_type: DataType, rules: Rules
) -> Column:
    """Check whether two values of the same type differ under the rules, using null-safe equality.

    The result is never null. Most pairs are identical as stored, so that cheap check comes first
    and only the remaining pairs are trimmed, case-folded or subtracted.
    """
    tolerance = rules.numeric_tolerance
    if tolerance is not None and isinstance(data_type, FLOATING_TYPES):
        # The difference between two infinities is NaN or infinite, so they never match here.
        within_tolerance = F.abs(left.cast("double") - right) <= float(tolerance)
        return ~F.coalesce(within_tolerance, left.eqNullSafe(right))
    if tolerance and isinstance(data_type, NumericType):
        within_tolerance = _is_within_exact_tolerance(
            left, right, data_type, Decimal(str(tolerance))
        )
        return ~(left.eqNullSafe(right) | within_tolerance.eqNullSafe(True))

    def is_match(match_rules: Rules) -> Column:
        return canonicalize(left, data_type, match_rules).eqNullSafe(
            canonicalize(right, data_type, match_rules)
        )

    if isinstance(data_type, StringType) and (
        rules.trim_strings or not rules.case_sensitive
    ):
        return ~(is_match(EXACT_MATCH_RULES) | is_match(rules))
    return ~is_match(rules)


def numbers_differ(
    left: Column, right: Column, types: Sequence[DataType], rules: Rules
) -> Column:
    """Apply ``values_differ`` to numbers of two different ``types``.

    If either is floating-point, both are cast to double. Otherwise the difference is exact, and
    a number that overflows when cast to the other's scale counts as different.
    """
    if any(isinstance(data_type, FLOATING_TYPES) for data_type in types):
        common_type = DoubleType()
    else:
        scale = max(getattr(data_type, "scale", 0) for data_type in types)
        common_type = find_lossless_common_type(*types) or DecimalType(
            MAX_DECIMAL_PRECISION, scale
        )
    left_cast = left.try_cast(common_type)
    right_cast = right.try_cast(common_type)
    overflowed = (left_cast.isNull() != left.isNull()) | (
        right_cast.isNull() != right.isNull()
    )
    return overflowed | values_differ(left_cast, right_cast, common_type, rules)


def find_lossless_common_type(*types: DataType) -> DataType | None:
    """Return a type that all ``types`` can be cast to without loss, or None if there is none."""
    type_classes = set(map(type, types))
    if type_classes <= set(FLOATING_TYPES):
        return DoubleType()
    if type_classes == {DateType, TimestampNTZType}:
        return TimestampNTZType()
    if type_classes <= _INTEGER_DIGITS.keys():
        return LongType()
    if type_classes <= {*_INTEGER_DIGITS, DecimalType}:
        scale = max(getattr(data_type, "scale", 0) for data_type in types)
        integer_digits = max(
            _INTEGER_DIGITS.get(type(t)) or t.precision - t.scale for t in types
        )
        if integer_digits + scale <= MAX_DECIMAL_PRECISION:
            return DecimalType(integer_digits + scale, scale)
    return None


def fingerprint(values: Iterable[tuple[Column, DataType]], seed: int = 0) -> Column:
    """Compute a 64-bit hash of typed values that is sensitive to the position of nulls.

    Spark's own hash skips nulls, so ``(null, 'a')`` and ``('a', null)`` would collide. Nested
    values are also hashed as JSON to capture the positions of nulls inside them.
    """
    hash_inputs = [F.lit(seed)]
    for value, data_type in values:
        hash_inputs += [value.isNull(), value]
        if isinstance(data_type, NESTED_TYPES):
            hash_inputs.append(F.to_json(value))
    return F.xxhash64(*hash_inputs)


def row_fingerprint(
    schema: StructType,
    key: Iterable[str] = (),
    values: Iterable[str] = (),
    rules: Rules = EXACT_MATCH_RULES,
    seed: int = 0,
) -> Column:
    """Return the ``fingerprint`` of a row's raw ``key`` and its ``values`` under the text rules."""
    typed_values = []
    for names, column_rules in ((key, EXACT_MATCH_RULES), (values, rules)):
        for name in names:
            data_type = schema[name].dataType
            typed_values.append(
                (canonicalize(named(name), data_type, column_rules), data_type)
            )
    return fingerprint(typed_values, seed)


def format_as_string(value: Column, data_type: DataType) -> Column:
    """Format a value as a string for long-format tables, preserving nulls."""
    if isinstance(data_type, TIMESTAMP_TYPES):
        return format_timestamp(value)
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, NESTED_TYPES):
        return F.to_json(value, _LOSSLESS_JSON_OPTIONS)
    return value.cast("string")


def get_sum_type(data_type: DataType) -> DataType:
    """Return the widened type used to sum a numeric type without overflow."""
    if isinstance(data_type, FLOATING_TYPES):
        return DoubleType()
    return DecimalType(MAX_DECIMAL_PRECISION, getattr(data_type, "scale", 0))


def exact_sum(amount: Column, data_type: DataType) -> Column:
    """Return the aggregate sum of the non-null amounts, or 0 if there are none."""
    sum_type = get_sum_type(data_type)
    return F.coalesce(F.sum(amount.cast(sum_type)), F.lit(0).cast(sum_type))


def exact_difference(
    left_total: Column, right_total: Column, data_type: DataType
) -> Column:
    """Return right minus left for two results of ``exact_sum``, preserving the decimal scale."""
    sum_type = get_sum_type(data_type)
    if isinstance(sum_type, DecimalType):
        # Reserve one digit of precision for the carry; otherwise Spark would reduce the scale.
        sum_type = DecimalType(MAX_DECIMAL_PRECISION - 1, sum_type.scale)
    return right_total.cast(sum_type) - left_total.cast(sum_type)


def _is_within_exact_tolerance(
    left: Column, right: Column, data_type: NumericType, tolerance: Decimal
) -> Column:
    """Check whether two integers or decimals differ by at most ``tolerance``; null on overflow."""
    if not isinstance(data_type, DecimalType):
        data_type = DecimalType(19, 0)
        left = left.cast(data_type)
        right = right.cast(data_type)
    scale = data_type.scale
    if (
        data_type.precision == MAX_DECIMAL_PRECISION
        and 0 < scale < MAX_DECIMAL_PRECISION - 2
    ):
        # Spark would reduce the scale to make room for the carry. Subtracting the integer and
        # fractional parts separately preserves it.
        integer_diff = (F.floor(left) - F.floor(right)).try_cast(
            DecimalType(MAX_DECIMAL_PRECISION - 1 - scale, 0)
        )
        one = F.lit(Decimal(1))
        diff = integer_diff + (F.pmod(left, one) - F.pmod(right, one))
    else:
        diff = F.try_subtract(left, right)
    if tolerance.adjusted() >= MAX_DECIMAL_PRECISION - scale:
        return diff.isNotNull()
    # Differences have the column's scale, so tolerance digits beyond that scale have no effect.
    bound = tolerance.quantize(
        Decimal(1).scaleb(-scale), ROUND_FLOOR, Context(prec=MAX_DECIMAL_PRECISION)
    )
    return F.abs(diff) <= F.lit(bound)


def _make_comparable(value: Column, data_type: DataType) -> Column:
    """Recursively convert maps to sorted entries and variants to JSON so Spark can compare them."""
    if not any(name in data_type.simpleString() for name in ("map<", "variant")):
        return value
    if isinstance(data_type, VariantType):
        return F.to_json(value)
    if isinstance(data_type, MapType):
        normalized_map = F.transform_values(
            value, lambda _, item: _make_comparable(item, data_type.valueType)
        )
        return F.sort_array(F.map_entries(normalized_map))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda item: _make_comparable(item, data_type.elementType)
        )
    fields = [
        _make_comparable(value[f.name], f.dataType).alias(f.name)
        for f in data_type.fields
    ]
    return F.when(value.isNotNull(), F.struct(*fields))
