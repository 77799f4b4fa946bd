"""Machine learning jobs that model the differences between source and target tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.jobs.backoffice import CRM, LINES, BackOffice, resolve_output_dir
from tieout.learning.conversion import fit_linear_conversions
from tieout.learning.linkage import RecordLinker
from tieout.learning.risk import RiskModel, label_exceptions
from tieout.learning.root_causes import learn_root_causes
from tieout.learning.suggestions import suggest_rules
from tieout.storage.scratch import materialize

# All non-key order-line columns. The id columns are categorical rather than numeric features.
LINE_ID_FEATURES = ("sku", "customer_id")
LINE_FEATURES = (
    "channel",
    "currency",
    "line_status",
    "quantity",
    "amount",
    "ordered_at",
    *LINE_ID_FEATURES,
)
# Columns that can identify a customer, and additional features that help distinguish customers.
CUSTOMER_IDENTITY_COLUMNS = ("full_name", "email", "phone", "opened_on")
CUSTOMER_FEATURES = (
    "country",
    "account_status",
    "credit_limit",
    "balance",
    "risk_score",
    "marketing_ok",
    "last_updated_at",
    "notes",
)


def learned_amount_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression to mismatched amounts to detect unit, sign and surcharge errors.

    Returns one row per currency, with the ``slope``, ``intercept`` and ``r_squared`` of the target
    amount regressed on the source amount.
    """
    return fit_linear_conversions(
        BackOffice(spark, data_dir).compare(LINES), "amount", ["currency"]
    )


def learned_mismatch_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each source order line by its risk of being missing or mismatched in the target.

    Each model is saved under ``output_dir/model``. The ``held_out`` orders are excluded from
    training, so their scores measure performance on unseen lines.
    """
    labeled_lines = materialize(
        label_exceptions(BackOffice(spark, data_dir).compare(LINES))
    )
    model = RiskModel.fit(
        labeled_lines.filter(~_is_held_out("order_id")),
        LINE_FEATURES,
        categories=LINE_ID_FEATURES,
    )
    model.save(spark, f"{resolve_output_dir(spark, output_dir)}/model")
    output_columns = (
        *LINES.primary_key,
        _is_held_out("order_id"),
        "is_exception",
        "risk",
    )
    return model.score(labeled_lines).select(*output_columns)


def learned_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each target customer to its source record, without using ids as features.

    Returns one row per target customer, with ``linked_customer_id`` and ``confidence``, both null
    if there is no confident match. The ``held_out`` customers are excluded from training, so their
    links can be used to evaluate the model.
    """
    sides = BackOffice(spark, data_dir).sides(CRM)
    linker = RecordLinker(
        *sides, "customer_id", (*CUSTOMER_IDENTITY_COLUMNS, *CUSTOMER_FEATURES)
    )
    links = linker.link(
        linker.fit(~_is_held_out("customer_id")), CUSTOMER_IDENTITY_COLUMNS
    )
    return links.select(
        "customer_id", _is_held_out("customer_id"), "linked_customer_id", "confidence"
    )


def learned_root_causes(
    spark: SparkSession, data_dir: str, limit: int | None = 12
) -> DataFrame:
    """Learn a short list of interpretable rules that explain most order-line exceptions.

    Each row gives ``conditions`` under which a ``symptom``, such as an amount mismatch, is far more
    frequent than in other lines. ``explained_share`` is the cumulative share explained. ``limit``
    caps the output to the top contributors but does not restrict the search.
    """
    comparison = BackOffice(spark, data_dir).compare(LINES)
    return learn_root_causes(
        comparison, LINE_FEATURES, limit, categories=LINE_ID_FEATURES
    )


def learned_rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest text rules, a tolerance and exclusions for the customer comparison, with reasons.

    Returns one row per registry ``setting``, with its ``suggested_value`` and the differences that
    it would remove and keep.
    """
    comparison = BackOffice(spark, data_dir).compare(replace(CRM, exclude_columns=()))
    return suggest_rules(comparison).table(spark)


def _is_held_out(id_column: str) -> Column:
    """Flag ids divisible by 5 as the holdout set: excluded from training, scored for evaluation."""
    return (F.col(id_column) % 5 == 0).alias("held_out")
