"""Sync a stored target table with its live source by merging a change set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.errors import RepairFailed
from tieout.operators.comparison import Comparison
from tieout.operators.pairing import compare
from tieout.operators.status import DIFFERENT, LEFT_ONLY, MATCH
from tieout.plans.definition import ComparisonDefinition
from tieout.storage.exports import export
from tieout.storage.files import AnyPath
from tieout.storage.table import StoredTable

ACTION = "repair_action"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
KEPT = "kept"


def build_change_set(comparison: Comparison) -> DataFrame:
    """Return one insert, update or delete for each changed or unmatched key.

    The result has the right table's columns plus ``repair_action``. Inserts and updates use the
    raw left values. Right-only columns keep their values, and deletes contain the removed row.
    """
    layout = comparison.layout
    status = comparison.status
    values = [
        (
            comparison.prevailing(n)
            if n in layout.names["left"]
            else comparison.right(n)
        ).alias(n)
        for n in layout.names["right"]
        if n != ACTION
    ]
    action = F.when(status == LEFT_ONLY, INSERTED).when(status == DIFFERENT, UPDATED)
    return comparison.exceptions().select(
        *values, action.otherwise(DELETED).alias(ACTION)
    )


def apply_change_set(target: StoredTable, changes_df: DataFrame) -> StoredTable:
    """Merge a change set into the target table. The merge is atomic and idempotent."""
    return target.merge(changes_df, delete=F.col(ACTION) == DELETED)


def repair(
    source_df: DataFrame,
    target: StoredTable,
    definition: ComparisonDefinition,
    change_set_dir: AnyPath,
    *,
    enforced_key: bool = False,
) -> DataFrame:
    """Write the change set, merge it into the target and return the repaired table.

    Each change set is saved in ``change_set_dir`` under the number of the commit it repairs.
    Matching rows are left unchanged. If the target has a ``repair_action`` column, it records the
    action taken. The result is compared with the source again, and ``RepairFailed`` is raised
    unless the state is MATCH.
    """
    comparison = compare(
        source_df, target.read(), definition, enforced_key=enforced_key
    )
    changes_df = export(
        build_change_set(comparison), change_set_dir, str(target.commit_number())
    )
    repaired_df = apply_change_set(target, changes_df).read()
    summary = (
        compare(source_df, repaired_df, definition, enforced_key=enforced_key)
        .summary()
        .first()
    )
    if summary.state != MATCH:
        raise RepairFailed(
            f"{target.folder} still disagrees after its repair: {summary.asDict()}"
        )
    return repaired_df
