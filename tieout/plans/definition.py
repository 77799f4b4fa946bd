"""Comparison definitions: two sources, a join key and the comparison rules."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from typing import Any

import yaml

from tieout.errors import InvalidDefinition
from tieout.plans.entry import (
    DEFAULT_DETAIL_ROW_LIMIT,
    ValidatedEntry,
    validate_entry,
    parse_entry,
)

SIDES = ("left", "right")


@dataclass(frozen=True)
class Source:
    """A table or view. ``connection`` is an ID resolved by a catalog, never a credential."""

    connection: str
    schema: str
    table: str

    def __str__(self) -> str:
        return f"{self.schema}.{self.table}"


@dataclass(frozen=True)
class Rules:
    """Rules that determine whether two values match.

    ``trim_strings`` ignores leading and trailing Unicode space separators. If ``case_sensitive``
    is false, strings are then lowercased. If ``numeric_tolerance`` is set, even to 0, numbers
    match when they differ by at most that amount, and infinities never match.
    """

    trim_strings: bool = True
    case_sensitive: bool = True
    numeric_tolerance: float | None = None

    def for_numbers_only(self) -> Rules:
        """Return a copy with string normalization disabled, for already normalized values."""
        return replace(self, trim_strings=False, case_sensitive=True)


@dataclass(frozen=True)
class ReportOptions:
    """Report settings. ``detail_row_limit`` caps each set of detail rows but never affects counts."""

    detail_row_limit: int = DEFAULT_DETAIL_ROW_LIMIT


@dataclass(frozen=True)
class ComparisonDefinition:
    """Configuration for one comparison. Validated on creation, so an instance is always valid.

    If ``primary_key`` is empty, a run uses the key declared by both sources. The name and
    sources may be left at their defaults when two DataFrames are compared directly.
    """

    name: str = "comparison"
    left: Source = Source("session", "frames", "left")
    right: Source = Source("session", "frames", "right")
    primary_key: tuple[str, ...] = ()
    description: str = ""
    exclude_columns: tuple[str, ...] = ()
    rules: Rules = Rules()
    report: ReportOptions = ReportOptions()

    def __post_init__(self) -> None:
        if errors := validate_entry(self.name, self.to_dict()).faults:
            raise InvalidDefinition(errors)

    @classmethod
    def from_dict(cls, name: str, content: Any) -> ComparisonDefinition:
        """Build a definition from the mapping stored under ``name`` in a registry."""
        return cls._from_entry(name, validate_entry(name, content))

    @classmethod
    def from_yaml(cls, name: str, text: str | None) -> ComparisonDefinition:
        """Build a definition from the YAML of one registry entry."""
        return cls._from_entry(name, parse_entry(name, text))

    def to_dict(self) -> dict[str, Any]:
        """Serialize to a dict that ``from_dict`` can load."""
        return {
            field: value for field, value in asdict(self).items() if field != "name"
        }

    def to_yaml(self) -> str:
        """Serialize to YAML that ``from_yaml`` can load."""
        return yaml.safe_dump(self.to_dict(), sort_keys=False, allow_unicode=True)

    @classmethod
    def _from_entry(cls, name: str, entry: ValidatedEntry) -> ComparisonDefinition:
        if entry.faults:
            raise InvalidDefinition(entry.faults)
        settings = entry.settings
        return cls(
            name,
            *(Source(**settings[side]) for side in SIDES),
            primary_key=tuple(settings["primary_key"]),
            description=settings["description"],
            exclude_columns=tuple(settings["exclude_columns"]),
            rules=Rules(**settings["rules"]),
            report=ReportOptions(**settings["report"]),
        )
