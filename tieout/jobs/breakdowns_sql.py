"""DuckDB reference queries for the jobs in ``breakdowns``."""

from tieout.jobs.backoffice_sql import LINES, MATCH_RATE, STATUS_COUNTS

# Resolve each key to its left row, falling back to the right row if the left is missing.
_RESOLVED_LINES_CTE = f"{LINES}, placed AS (SELECT *, if(key_status = 'right_only', r, l) AS own FROM lines)"

MATCH_RATE_BY_SEGMENT = f"""
    WITH {_RESOLVED_LINES_CTE}
    SELECT ['both', 'channel', 'currency', 'total'][grouping(channel, currency) + 1] AS grain,
        channel, currency, {STATUS_COUNTS}, {MATCH_RATE}
    FROM (SELECT trim(own.channel) AS channel, trim(own.currency) AS currency, key_status
        FROM placed)
    GROUP BY CUBE (channel, currency)"""

DAILY_MATCH_RATE = f"""
    WITH {_RESOLVED_LINES_CTE},
    days AS (
        SELECT own.ordered_at::DATE AS order_day, {STATUS_COUNTS}, {MATCH_RATE}, count(*) AS n
        FROM placed GROUP BY order_day)
    SELECT * EXCLUDE (n),
        (SELECT sum(matching) / sum(n) FROM days WHERE d.order_day - order_day BETWEEN 0 AND 6)
            AS trailing_rate
    FROM days d"""

ORDER_STATUS_ROLLUP = f"""
    WITH {LINES}
    SELECT order_id, {STATUS_COUNTS},
        CASE WHEN left_only = count(*) THEN 'left_only' WHEN right_only = count(*) THEN 'right_only'
            WHEN left_only + right_only > 0 THEN 'lines_differ'
            WHEN different > 0 THEN 'values_differ' ELSE 'matching' END AS order_status
    FROM lines GROUP BY order_id"""

MOST_AFFECTED_CUSTOMERS = f"""
    WITH {_RESOLVED_LINES_CTE},
    owners AS (
        SELECT own.customer_id AS customer_id, count(*) AS line_count,
            count(*) FILTER (key_status <> 'matching') AS exception_count,
            sum(abs(coalesce(r.amount, 0) - coalesce(l.amount, 0))) AS amount_at_stake
        FROM placed GROUP BY ALL)
    SELECT row_number() OVER (ORDER BY amount_at_stake DESC, customer_id)::INT AS place,
        customer_id, full_name, line_count, exception_count, amount_at_stake
    FROM owners LEFT JOIN crm_left USING (customer_id)
    WHERE customer_id IS NOT NULL AND exception_count > 0 QUALIFY place <= 100"""

AMOUNT_BRIDGE = f"""
    WITH {LINES},
    legs AS (
        SELECT trim(l.currency) AS currency, coalesce(l.amount, 0) AS a, 0 AS b, changed, l, r
        FROM lines WHERE l.here
        UNION ALL SELECT trim(r.currency), 0, coalesce(r.amount, 0), changed, l, r
        FROM lines WHERE r.here),
    fates AS (
        SELECT *, changed IS NULL AS alone,
            NOT alone AND trim(l.currency) IS DISTINCT FROM trim(r.currency) AS moved
        FROM legs)
    SELECT currency, sum(a) AS left_amount, sum(if(alone, a, 0)) AS left_only_amount,
        sum(if(moved, a, 0)) AS moved_out, sum(if(alone OR moved, 0, b - a)) AS changed_amount,
        sum(if(moved, b, 0)) AS moved_in, sum(if(alone, b, 0)) AS right_only_amount,
        sum(b) AS right_amount
    FROM fates GROUP BY currency"""
