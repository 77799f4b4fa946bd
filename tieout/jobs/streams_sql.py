"""DuckDB SQL equivalents of the jobs in ``streams``, assuming all files have arrived."""

from tieout.jobs.backoffice_sql import (
    REPLAY_CONDITION,
    LINES,
    RECORDS_CTE,
    TIMELINE_CTE,
)

STREAM_EXTRACT_CHUNKS = f"""
    WITH {RECORDS_CTE}
    SELECT chunk_id, bool_or(record_no = 0) AS has_header,
        count(*) FILTER (record_no <> 0) AS record_count, count(customer_id) AS staged_count,
        count(reject_reason) AS rejected_count,
        greatest(max(record_no), 0) - count(*) FILTER (record_no > 0) AS missing_count
    FROM (SELECT DISTINCT chunk_id, record_no FROM crm_extract)
    LEFT JOIN records USING (chunk_id, record_no) GROUP BY chunk_id"""

STREAM_LOAD_CHECK = f"""
    WITH {LINES}
    SELECT order_id, line_number, key_status, array_to_string(changed, ',') AS changed_columns
    FROM lines WHERE key_status IN ('right_only', 'different')"""

STREAM_DUPLICATE_KEYS = """
    SELECT book, doc_no, count(*) AS row_count, min(posted_at) AS first_posted_at,
        max(posted_at) AS last_posted_at
    FROM ledger_right GROUP BY ALL HAVING row_count > 1"""

STREAM_KEY_STATUS = f"""
    WITH {TIMELINE_CTE}
    SELECT customer_id, key_status, nullif(changed_at, '-infinity') AS last_changed_at
    FROM timeline
    QUALIFY changed_at = max(changed_at) OVER (PARTITION BY customer_id)
        AND key_status <> 'absent'"""

STREAM_UNREPLICATED_CHANGES = f"""
    SELECT DISTINCT change_id, customer_id, op, changed_at FROM crm_feed l
    WHERE side = 'left'
        AND changed_at + INTERVAL 900 SECOND < (SELECT max(changed_at) FROM crm_feed)
        AND NOT EXISTS (FROM crm_feed r
            WHERE {REPLAY_CONDITION} AND r.changed_at <= l.changed_at + INTERVAL 900 SECOND)"""

STREAM_HOURLY_CHANGE_BALANCE = """
    SELECT date_trunc('hour', changed_at) AS hour_start, op,
        count(DISTINCT change_id) FILTER (side = 'left') AS left_changes,
        count(DISTINCT change_id) FILTER (side = 'right') AS right_changes,
        left_changes - right_changes AS shortfall
    FROM crm_feed WHERE side IN ('left', 'right') GROUP BY hour_start, op"""
