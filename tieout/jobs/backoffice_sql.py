"""Shared SQL fragments for the jobs' DuckDB reference queries.

DuckDB's ``trim`` strips the Unicode space separators and its ``lower`` uses the simple case
mapping, so they implement the text rules directly.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def differs_sql(name: str, template: str = "{}") -> str:
    """Build a predicate for a column differing between ``l`` and ``r``, wrapped in ``template``."""
    return f"({template.format(f'l.{name}')} IS DISTINCT FROM {template.format(f'r.{name}')})"


def exceeds_tolerance_sql(name: str, tolerance: object, template: str = "{}") -> str:
    """Build a predicate for a numeric column of ``l`` and ``r`` differing beyond the tolerance."""
    left = template.format(f"l.{name}")
    right = template.format(f"r.{name}")
    return f"""(CASE WHEN {left} IS NULL OR {right} IS NULL
        THEN ({left} IS NULL) <> ({right} IS NULL) ELSE abs({left} - {right}) > {tolerance} END)"""


def union_all_sql(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(statements)


def paired(
    table: str, join_keys: Iterable[str], diff_predicates: Mapping[str, str]
) -> str:
    """Build a full outer join with rows ``l`` and ``r``, ``changed`` columns and status per key."""
    changed_sql = ", ".join(
        f"CASE WHEN {predicate} THEN '{name}' END"
        for name, predicate in diff_predicates.items()
    )
    return f"""
        SELECT {", ".join(f"coalesce(l.{name}, r.{name}) AS {name}" for name in join_keys)}, l, r,
            CASE WHEN l.here AND r.here
                THEN [c FOR c IN [{changed_sql}]::VARCHAR[] IF c IS NOT NULL] END AS changed,
            CASE WHEN r.here IS NULL THEN 'left_only' WHEN l.here IS NULL THEN 'right_only'
                WHEN len(changed) > 0 THEN 'different' ELSE 'matching' END AS key_status
        FROM (SELECT *, true AS here FROM {table}_left) l
        FULL JOIN (SELECT *, true AS here FROM {table}_right) r
            ON {" AND ".join(f"l.{name} IS NOT DISTINCT FROM r.{name}" for name in join_keys)}"""


TRIMMED = "trim({})"
TRIMMED_LOWERCASE = "lower(trim({}))"
NAN_AS_NULL = "nullif({}, 'NaN'::DOUBLE)"

CRM_DIFFERENCES = {
    "full_name": differs_sql("full_name", TRIMMED_LOWERCASE),
    "email": differs_sql("email", TRIMMED_LOWERCASE),
    "phone": differs_sql("phone", TRIMMED_LOWERCASE),
    "country": differs_sql("country", TRIMMED_LOWERCASE),
    "account_status": differs_sql("account_status", TRIMMED_LOWERCASE),
    "parent_id": differs_sql("parent_id"),
    "credit_limit": exceeds_tolerance_sql("credit_limit", 0.0001),
    "balance": exceeds_tolerance_sql("balance", 0.0001, "{}::DECIMAL(38,6)"),
    "risk_score": exceeds_tolerance_sql("risk_score", 0.0001, NAN_AS_NULL),
    "opened_on": differs_sql("opened_on"),
    "marketing_ok": differs_sql("marketing_ok"),
    "notes": differs_sql("notes", TRIMMED_LOWERCASE),
}
LINE_DIFFERENCES = {
    "customer_id": differs_sql("customer_id"),
    "sku": differs_sql("sku", TRIMMED),
    "quantity": differs_sql("quantity"),
    "amount": differs_sql("amount"),
    "currency": differs_sql("currency", TRIMMED),
    "channel": differs_sql("channel", TRIMMED),
    "line_status": differs_sql("line_status", TRIMMED),
    "ordered_at": differs_sql("ordered_at"),
}

CUSTOMERS_CTE = f"customers AS ({paired('crm', ['customer_id'], CRM_DIFFERENCES)})"
LINES = f"lines AS ({paired('lines', ['order_id', 'line_number'], LINE_DIFFERENCES)})"

STATUS_COUNTS = ", ".join(
    f"count(*) FILTER (key_status = '{status}') AS {status}"
    for status in ("matching", "different", "left_only", "right_only")
)
MATCH_RATE = "coalesce(avg((key_status = 'matching')::INT), 1) AS exact_match_rate"
SUMMARY_METRICS = f"""
    count(*) FILTER (key_status <> 'right_only') AS left_total,
    count(*) FILTER (key_status <> 'left_only') AS right_total,
    count(*) FILTER (key_status IN ('matching', 'different')) AS matched_keys,
    count(*) FILTER (key_status = 'matching') AS exact_matches,
    count(*) FILTER (key_status = 'different') AS changed_rows,
    count(*) FILTER (key_status = 'left_only') AS left_only,
    count(*) FILTER (key_status = 'right_only') AS right_only,
    {MATCH_RATE},
    if(count(*) FILTER (key_status <> 'matching') = 0, 'MATCH', 'DIFFERENCES FOUND') AS state"""

# Deduplicate the extract's records and cast the well-formed ones to their column types.
RECORDS_CTE = r"""
    split_lines AS (
        SELECT DISTINCT chunk_id, record_no, string_split(record_text, '|') AS f
        FROM crm_extract WHERE record_no <> 0),
    judged_lines AS (
        SELECT *, CASE
            WHEN len(f) IS DISTINCT FROM 5 THEN 'field_count'
            WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'customer_id'
            WHEN NOT regexp_full_match(f[4], '(-?[0-9]{1,12}(\.[0-9]{1,2})?)?') THEN 'credit_limit'
            WHEN f[5] <> '' AND (NOT regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                OR f[5] LIKE '0000%' OR try_cast(f[5] AS DATE) IS NULL) THEN 'opened_on'
            END AS reject_reason,
            if(reject_reason IS NULL, f, NULL) AS good
        FROM split_lines),
    records AS (
        SELECT chunk_id, record_no, good[1]::BIGINT AS customer_id,
            nullif(good[2], '') AS full_name, nullif(good[3], '') AS account_status,
            nullif(good[4], '')::DECIMAL(14,2) AS credit_limit,
            nullif(good[5], '')::DATE AS opened_on, reject_reason
        FROM judged_lines)"""

DECLARED_KEYS_CTE = """
    declared AS (
        SELECT connection_id, owner_name, k.table_name,
            list(column_name ORDER BY column_position NULLS LAST, column_name) AS key_columns,
            bool_and(constraint_status = 'ENABLED') AS enabled
        FROM dict_constraints k JOIN dict_cons_columns c
            USING (connection_id, owner_name, constraint_name)
        WHERE constraint_type = 'P' GROUP BY ALL)"""

# Each customer's version history on both sides, with its status initially and after each change.
TIMELINE_CTE = """
    states AS (
        SELECT 'left' AS side, customer_id, 'I' AS op, '-infinity'::TIMESTAMP AS changed_at,
            NULL::BIGINT AS change_id, full_name, account_status, balance FROM crm_left
        UNION ALL
        SELECT 'right', customer_id, 'I', '-infinity'::TIMESTAMP, NULL, full_name, account_status,
            balance FROM crm_right
        UNION ALL
        SELECT DISTINCT side, customer_id, op, changed_at, change_id, full_name, account_status,
            balance FROM crm_feed WHERE side IN ('left', 'right')),
    settled AS (
        SELECT *, if(op = 'D', NULL, [trim(full_name), trim(account_status), balance::VARCHAR]) AS v
        FROM states QUALIFY row_number()
            OVER (PARTITION BY side, customer_id, changed_at ORDER BY change_id DESC) = 1),
    timeline AS (
        SELECT m.customer_id, m.changed_at, CASE
            WHEN l.v IS NULL AND r.v IS NULL THEN 'absent' WHEN r.v IS NULL THEN 'left_only'
            WHEN l.v IS NULL THEN 'right_only' WHEN l.v IS DISTINCT FROM r.v THEN 'different'
            ELSE 'matching' END AS key_status
        FROM (SELECT DISTINCT customer_id, changed_at FROM states) m
        ASOF LEFT JOIN (FROM settled WHERE side = 'left') l
            ON m.customer_id = l.customer_id AND m.changed_at >= l.changed_at
        ASOF LEFT JOIN (FROM settled WHERE side = 'right') r
            ON m.customer_id = r.customer_id AND m.changed_at >= r.changed_at)"""

# True if change ``r`` is a replay of change ``l`` on the replica.
REPLAY_CONDITION = """r.side = 'right' AND r.customer_id = l.customer_id AND r.op = l.op
    AND r.balance IS NOT DISTINCT FROM l.balance AND r.changed_at >= l.changed_at"""
