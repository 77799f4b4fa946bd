"""DuckDB SQL equivalents of the jobs in ``runs``."""

from tieout.jobs.backoffice_sql import (
    CUSTOMERS_CTE,
    DECLARED_KEYS_CTE,
    SUMMARY_METRICS,
    LINES,
    RECORDS_CTE,
    paired,
    differs_sql,
)
from tieout.jobs.diagnosis_sql import RENUMBERED_CUSTOMERS

RUN_NAMED_COMPARISON = f"""
    WITH {CUSTOMERS_CTE}
    SELECT 'crm_nightly' AS comparison_name, {SUMMARY_METRICS},
        'crm_nightly/manual_2025-07-01T02_00' AS run_folder
    FROM customers"""

RUN_DISCOVERED_KEY_COMPARISON = f"""
    WITH {LINES}, {DECLARED_KEYS_CTE}
    SELECT 'lines_nightly' AS comparison_name,
        (SELECT array_to_string(key_columns, ', ') FROM declared WHERE connection_id = 'erp_left'
            AND owner_name = 'BACKOFFICE' AND table_name = 'LINES') AS primary_key,
        {SUMMARY_METRICS}
    FROM lines"""

RUN_SCREENED_COMPARISON = f"""
    WITH {CUSTOMERS_CTE} SELECT 'crm_nightly' AS comparison_name, {SUMMARY_METRICS} FROM customers"""

RUN_REQUEST_DISPATCH = """
    WITH asked AS (
        SELECT DISTINCT request_id, run_id, requested_at, CASE WHEN json_valid(conf) THEN
            CASE WHEN json_type(conf, '$.comparison_name') = 'VARCHAR'
                THEN json_extract_string(conf, '$.comparison_name') END END AS comparison_name
        FROM run_requests),
    decided AS (
        SELECT *, CASE
            WHEN comparison_name IS NULL THEN 'no_name'
            WHEN comparison_name IN ('.', '..') THEN 'bad_name'
            WHEN NOT regexp_full_match(comparison_name, '[A-Za-z0-9_.-]+') THEN 'bad_name'
            WHEN known.comparison_name IS NULL THEN 'unknown_name'
            WHEN coalesce(run_id, '') IN ('', '.', '..') THEN 'bad_run_id'
            ELSE 'accepted' END AS decision,
            CASE WHEN decision = 'accepted' THEN comparison_name || '/'
                || regexp_replace(run_id, '[^A-Za-z0-9_.-]+', '_', 'g') END AS run_folder
        FROM asked LEFT JOIN comparison_registry known USING (comparison_name))
    SELECT request_id, comparison_name, decision, run_folder, CASE WHEN decision = 'accepted' THEN
        row_number() OVER (PARTITION BY run_folder ORDER BY requested_at, request_id) END AS attempt
    FROM decided"""

_EXTRACT_DIFFERENCES = {
    "full_name": differs_sql("full_name", "trim(nullif({}, ''))"),
    "account_status": differs_sql("account_status", "trim(nullif({}, ''))"),
    "credit_limit": differs_sql("credit_limit"),
    "opened_on": differs_sql("opened_on"),
}

RUN_EXTRACT_COMPARISON = f"""
    WITH {RECORDS_CTE},
    delivery_left AS (FROM crm_left),
    delivery_right AS (
        SELECT *, count(*) OVER (PARTITION BY customer_id) AS n FROM records
        WHERE reject_reason IS NULL QUALIFY row_number() OVER (PARTITION BY customer_id) = 1)
    SELECT customer_id, coalesce(r.n, 0) AS extract_records,
        if(r.n > 1, 'ambiguous', p.key_status) AS key_status,
        CASE WHEN r.n = 1 AND len(changed) > 0 THEN array_to_string(changed, ',') END
            AS changed_columns
    FROM ({paired("delivery", ["customer_id"], _EXTRACT_DIFFERENCES)}) p"""

RUN_MIGRATION_ACCEPTANCE = f"""
    WITH {LINES},
    judged AS (
        SELECT lines.*, [c FOR c IN changed IF CASE c
            WHEN 'customer_id' THEN new_customer_id = r.customer_id
            WHEN 'line_status'
                THEN trim(l.line_status) = 'CANCELLED' AND trim(r.line_status) = 'VOID'
            WHEN 'amount' THEN r.amount % 0.01 = 0 AND abs(l.amount - r.amount) <= 0.005
            WHEN 'ordered_at' THEN date_trunc('second', l.ordered_at) = r.ordered_at END] AS agreed
        FROM lines LEFT JOIN ({RENUMBERED_CUSTOMERS}) ids ON ids.customer_id = l.customer_id
        WHERE key_status <> 'matching')
    SELECT order_id, line_number, if(agreed = changed, 'explained', key_status) AS key_status,
        nullif(array_to_string(agreed, ','), '') AS explained_columns,
        nullif(array_to_string([c FOR c IN changed IF NOT list_contains(agreed, c)], ','), '')
            AS open_columns
    FROM judged"""
