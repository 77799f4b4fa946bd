"""DuckDB SQL equivalents of the jobs in ``upkeep``."""

from tieout.jobs.backoffice_sql import (
    REPLAY_CONDITION,
    LINES,
    MATCH_RATE,
    STATUS_COUNTS,
    TIMELINE_CTE,
)

_IS_EXCEPTION = "NOT IN ('matching', 'absent')"

REPAIR_MERGE = f"""
    WITH {LINES}
    SELECT * EXCLUDE (here) FROM (
        SELECT unnest(if(key_status = 'matching', r, l)), CASE key_status WHEN 'matching'
            THEN 'kept' WHEN 'different' THEN 'updated' ELSE 'inserted' END AS repair_action
        FROM lines WHERE l.here)"""

APPLY_CHANGE_FEED = f"""
    WITH {TIMELINE_CTE}
    SELECT side, customer_id, full_name, account_status, balance, change_id AS last_change_id
    FROM settled
    QUALIFY row_number() OVER (PARTITION BY side, customer_id ORDER BY changed_at DESC) = 1
        AND op <> 'D'"""

INCREMENTAL_RECOMPARE = f"""
    WITH {TIMELINE_CTE},
    ends AS (
        SELECT customer_id,
            coalesce(max(key_status) FILTER (isinf(changed_at)), 'absent') AS old_status,
            arg_max(key_status, changed_at) AS new_status
        FROM timeline GROUP BY customer_id)
    SELECT *, CASE WHEN old_status {_IS_EXCEPTION} AND new_status {_IS_EXCEPTION} THEN 'open'
        WHEN old_status {_IS_EXCEPTION} THEN 'resolved' WHEN new_status {_IS_EXCEPTION} THEN 'new'
        END AS turnover
    FROM ends WHERE turnover IS NOT NULL"""

SCHEDULED_RUN_HISTORY = f"""
    WITH {TIMELINE_CTE},
    runs AS (
        SELECT run_day, customer_id, nullif(arg_max(key_status, changed_at), 'absent') AS key_status
        FROM (SELECT DISTINCT changed_at::DATE AS run_day FROM crm_feed)
        LEFT JOIN timeline ON changed_at < run_day + 1 GROUP BY ALL)
    SELECT run_day, {STATUS_COUNTS}, {MATCH_RATE} FROM runs GROUP BY run_day"""

EXCEPTION_AGING = f"""
    WITH {TIMELINE_CTE},
    marked AS (
        SELECT *, max(changed_at) FILTER (NOT key_status {_IS_EXCEPTION})
            OVER (PARTITION BY customer_id) AS last_sound
        FROM timeline)
    SELECT customer_id, arg_max(key_status, changed_at) AS key_status,
        nullif(min(changed_at), '-infinity') AS open_since
    FROM marked WHERE last_sound IS NULL OR changed_at > last_sound GROUP BY customer_id"""

REPLICATION_LAG = f"""
    SELECT l.change_id, l.customer_id, r.change_id AS replay_change_id,
        (epoch_us(r.changed_at) - epoch_us(l.changed_at)) // 1000000 AS lag_seconds,
        CASE WHEN r.change_id IS NOT NULL
            THEN trim(l.full_name) IS NOT DISTINCT FROM trim(r.full_name)
            AND trim(l.account_status) IS NOT DISTINCT FROM trim(r.account_status) END AS intact
    FROM crm_feed l LEFT JOIN crm_feed r ON {REPLAY_CONDITION} WHERE l.side = 'left'
    QUALIFY row_number() OVER (PARTITION BY l.change_id ORDER BY r.changed_at, r.change_id) = 1"""
