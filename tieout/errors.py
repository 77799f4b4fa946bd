"""Exceptions raised when a comparison is rejected or fails."""

from __future__ import annotations

from collections.abc import Mapping
from typing import TYPE_CHECKING

if TYPE_CHECKING:
    from tieout.operators.keys import KeyStats


class Refusal(ValueError):
    """A comparison cannot run as defined. ``outcome`` is the code shown in run overviews."""

    outcome = "refused"


class InvalidDefinition(Refusal):
    """A definition violates the registry schema. ``faults`` maps field paths to error messages."""

    outcome = "invalid"

    def __init__(self, faults: Mapping[str, str]):
        super().__init__("; ".join(faults.values()))
        self.faults = dict(faults)


class NoKey(Refusal):
    """No key is configured, and the left source declares none."""

    outcome = "no_key"


class KeyMismatch(Refusal):
    """No key is configured, and the two sources declare different keys."""

    outcome = "key_mismatch"


class UnknownSource(Refusal):
    """A connection id or table was not found."""

    outcome = "unknown_source"


class KeyMissing(Refusal):
    """A key column is missing from one side."""

    outcome = "key_missing"


class DuplicateKeys(Refusal):
    """Duplicate keys on ``side`` prevent pairing rows. ``census`` has key stats for both sides."""

    def __init__(self, side: str, key_stats: KeyStats):
        duplicate_count = getattr(key_stats, side).repeated_keys
        super().__init__(
            f"the {side} side has {duplicate_count:,} duplicate keys; rows cannot be paired"
        )
        self.outcome = f"duplicate_{side}"
        self.side = side
        self.census = key_stats


class TypeMismatch(Refusal):
    """A key or compared column has different types on the two sides."""

    outcome = "type_mismatch"


class UnknownComparison(KeyError):
    """The registry has no entry with the requested name."""


class NotCompared(KeyError):
    """Differences were requested for a column that is excluded from the comparison."""


class RepairFailed(RuntimeError):
    """A repaired copy still differs from the live table."""
