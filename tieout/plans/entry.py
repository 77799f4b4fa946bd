"""The schema of a registry entry: its fields, defaults and validation rules.

This module is pickled by value for the executors, so it imports nothing from the package.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable
from typing import Any, NamedTuple

import yaml

# Characters allowed in comparison and run folder names, as the body of a regex character class.
NAME_CHARACTERS = "A-Za-z0-9_.-"
DEFAULT_DETAIL_ROW_LIMIT = 500_000


class Field(NamedTuple):
    """Schema for one setting. ``accepts`` validates it and ``expected`` describes valid values."""

    expected: str
    accepts: Callable[[Any], bool]
    default: Any = None
    required: bool = False
    convert: Callable[[Any], Any] = lambda value: value


class Section(NamedTuple):
    """Schema for a mapping of settings."""

    fields: dict[str, Field | Section]
    required: bool = False
    allows_others: bool = True


def _is_name(value: Any) -> bool:
    return isinstance(value, str) and bool(value.strip())


def _is_name_list(value: Any) -> bool:
    return isinstance(value, (list, tuple)) and all(map(_is_name, value))


def _is_number(value: Any, min_value: float, max_value: float) -> bool:
    return type(value) in (int, float) and min_value <= value <= max_value


def _is_tolerance(value: Any) -> bool:
    # YAML 1.1 parses a number such as 1e-5 as a string because it has no decimal point.
    if isinstance(value, str) and re.fullmatch(
        r"[0-9]+(\.[0-9]*)?[eE][-+]?[0-9]+", value
    ):
        value = float(value)
    return _is_number(value, 0, sys.float_info.max)


_NAME = Field("non-blank text", _is_name, required=True)
_NAMES = Field("a list of non-blank text", _is_name_list, ())
_SWITCH = Field("true or false", lambda value: isinstance(value, bool), True)
_TOLERANCE = Field("a finite number, 0 or more", _is_tolerance, convert=float)
_ROW_LIMIT = Field(
    "a whole number, 1 or more",
    lambda n: _is_number(n, 1, 2**63 - 1) and n == int(n),
    DEFAULT_DETAIL_ROW_LIMIT,
    convert=int,
)
_SOURCE = Section({"connection": _NAME, "schema": _NAME, "table": _NAME}, required=True)

FORM = Section(
    {
        "description": Field("text", lambda value: isinstance(value, str), ""),
        "left": _SOURCE,
        "right": _SOURCE,
        "primary_key": _NAMES,
        "exclude_columns": _NAMES,
        "rules": Section(
            {
                "trim_strings": _SWITCH,
                "case_sensitive": _SWITCH,
                "numeric_tolerance": _TOLERANCE,
            },
            allows_others=False,
        ),
        "report": Section({"detail_row_limit": _ROW_LIMIT}, allows_others=False),
    },
    required=True,
)


class ValidatedEntry(NamedTuple):
    """An entry's settings with defaults applied, and its validation errors keyed by field path.

    ``settings`` is only usable when ``faults`` is empty.
    """

    settings: dict[str, Any] | None
    faults: dict[str, str]


def validate_name(name: Any) -> dict[str, str]:
    """Return any validation error for a comparison name, which is also used as a folder name."""
    if isinstance(name, str) and re.fullmatch(f"[{NAME_CHARACTERS}]+", name):
        return {}
    return {"name": f"name {name!r} must be one or more of {NAME_CHARACTERS}"}


def validate_entry(name: str, content: Any) -> ValidatedEntry:
    """Validate a parsed entry against the schema, collecting all errors."""
    errors = validate_name(name)
    return ValidatedEntry(
        _validate_and_fill_defaults(FORM, content, (), errors), errors
    )


def parse_entry(name: str, text: str | None) -> ValidatedEntry:
    """Parse and validate an entry's YAML. Parse errors are returned in ``faults``, not raised."""
    try:
        content = yaml.safe_load(text or "")
    except (
        yaml.YAMLError,
        ValueError,
        LookupError,
        AttributeError,
        RecursionError,
    ) as error:
        reason = " ".join(str(error).split())
        return ValidatedEntry(
            None,
            validate_name(name) | {"entry": f"entry is not readable YAML: {reason}"},
        )
    return validate_entry(name, content)


def _validate_and_fill_defaults(
    schema: Field | Section, value: Any, path: tuple[str, ...], faults: dict[str, str]
) -> Any:
    def add_error(message: str, *subpath: str) -> None:
        field_path = ".".join((*path, *subpath)) or "entry"
        faults[field_path] = f"{field_path} {message}"

    if value is None and schema.required:
        return add_error("is missing")
    if isinstance(schema, Field):
        if value is None:
            return schema.default
        return (
            schema.convert(value)
            if schema.accepts(value)
            else add_error(f"must be {schema.expected}")
        )
    settings = {} if value is None else value
    if not isinstance(settings, dict):
        return add_error("must be a mapping")
    for name in settings:
        if name not in schema.fields and not schema.allows_others:
            add_error(f"is not one of {', '.join(schema.fields)}", str(name))
    return {
        name: _validate_and_fill_defaults(
            field_schema, settings.get(name), (*path, name), faults
        )
        for name, field_schema in schema.fields.items()
    }
