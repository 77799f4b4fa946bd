"""DuckDB reference queries for the jobs in ``diagnosis``."""

from tieout.jobs.backoffice_sql import CUSTOMERS_CTE, LINES, RECORDS_CTE, union_all_sql

_LINES_JOIN = "lines_left l JOIN lines_right r USING (order_id, line_number)"

CHANGE_PATTERNS = f"""
    WITH {CUSTOMERS_CTE}
    SELECT array_to_string(changed, ',') AS pattern, count(*) AS pair_count,
        count(*) / sum(count(*)) OVER () AS share, min(customer_id) AS example_customer_id
    FROM customers WHERE key_status = 'different' GROUP BY changed"""

_TEXT_CELLS = union_all_sql(
    f"""SELECT customer_id, '{name}' AS column_name, l.{name} AS a, r.{name} AS b
    FROM crm_left l JOIN crm_right r USING (customer_id) WHERE a IS DISTINCT FROM b"""
    for name in ("full_name", "email", "phone", "notes")
)

TEXT_DIFFERENCE_CAUSES = rf"""
    SELECT customer_id, column_name,
        CASE WHEN a IS NULL THEN 'missing_left' WHEN b IS NULL THEN 'missing_right'
            WHEN trim(a) = trim(b) THEN 'padding'
            WHEN lower(trim(a)) = lower(trim(b)) THEN 'letter_case'
            WHEN regexp_replace(a, '[\p{{Zs}}\t\r\n]', '', 'g')
                = regexp_replace(b, '[\p{{Zs}}\t\r\n]', '', 'g') THEN 'white_space'
            WHEN starts_with(a, b) THEN 'truncated' ELSE 'other' END AS cause,
        length(a)::INT AS left_length, length(b)::INT AS right_length,
        CASE WHEN a <> b THEN list_position([pair[1] IS DISTINCT FROM pair[2]
            FOR pair IN list_zip(string_split(a, ''), string_split(b, ''))], true)
            END AS first_difference
    FROM ({_TEXT_CELLS})"""

_CODE_CELLS = union_all_sql(
    f"""SELECT '{name}' AS column_name, trim(l.{name}) AS left_value, trim(r.{name}) AS right_value
    FROM {_LINES_JOIN}"""
    for name in ("currency", "channel", "line_status")
)

CODE_TRANSITIONS = f"""
    SELECT column_name, left_value, right_value, count(*) AS pair_count,
        count(*) / sum(count(*)) OVER (PARTITION BY column_name, left_value) AS share_of_left_value
    FROM ({_CODE_CELLS}) GROUP BY column_name, left_value, right_value
    QUALIFY left_value IS DISTINCT FROM right_value"""

TIMESTAMP_OFFSETS = f"""
    WITH sorted AS (
        SELECT l.channel, l.ordered_at AS a, r.ordered_at AS b, epoch_us(b) - epoch_us(a) AS gap,
            CASE WHEN a IS NULL THEN 'missing_left' WHEN b IS NULL THEN 'missing_right'
                WHEN b = a - to_microseconds(microsecond(a) % 1000000) THEN 'fraction_dropped'
                WHEN b = a::DATE THEN 'time_dropped'
                WHEN gap % 3600000000 = 0 THEN 'whole_hours' ELSE 'other' END AS cause
        FROM {_LINES_JOIN} WHERE a IS DISTINCT FROM b)
    SELECT channel, cause,
        CASE WHEN cause = 'whole_hours' THEN gap // 3600000000 END AS offset_hours,
        count(*) AS pair_count, min(a) AS first_at, max(a) AS last_at
    FROM sorted GROUP BY ALL"""

_THREE_WAY_CELLS = union_all_sql(
    f"""SELECT customer_id, '{name}' AS column_name, trim(nullif(l.{name}::VARCHAR, '')) AS a,
        trim(nullif(r.{name}::VARCHAR, '')) AS b, trim(x.{name}::VARCHAR) AS c
    FROM crm_left l JOIN crm_right r USING (customer_id) JOIN once x USING (customer_id)"""
    for name in ("full_name", "account_status", "credit_limit", "opened_on")
)

THREE_WAY_COMPARISON = f"""
    WITH {RECORDS_CTE},
    once AS (FROM records QUALIFY count(*) OVER (PARTITION BY customer_id) = 1)
    SELECT customer_id, column_name,
        CASE WHEN b IS NOT DISTINCT FROM c THEN 'left' WHEN a IS NOT DISTINCT FROM c THEN 'right'
            WHEN a IS NOT DISTINCT FROM b THEN 'extract' ELSE 'all' END AS odd_source
    FROM ({_THREE_WAY_CELLS}) WHERE a IS DISTINCT FROM b OR a IS DISTINCT FROM c"""

MISSING_KEY_RUNS = f"""
    WITH {LINES},
    islands AS (
        SELECT [order_id, line_number] AS k, key_status, row_number() OVER (ORDER BY k)
            - row_number() OVER (PARTITION BY key_status ORDER BY k) AS island
        FROM lines)
    SELECT min(k)[1] AS first_order_id, min(k)[2] AS first_line_number, max(k)[1] AS last_order_id,
        max(k)[2] AS last_line_number, key_status, count(*) AS key_count
    FROM islands WHERE key_status IN ('left_only', 'right_only') GROUP BY key_status, island"""

NARROW_MISMATCH_RANGES = f"""
    WITH {LINES}
    SELECT range_width,
        order_id - (order_id % range_width + range_width) % range_width AS range_start,
        count(*) FILTER (key_status <> 'right_only') AS left_rows,
        count(*) FILTER (key_status <> 'left_only') AS right_rows
    FROM (SELECT order_id, key_status, unnest([65536, 4096, 256, 16]) AS range_width FROM lines)
    GROUP BY ALL HAVING bool_or(key_status <> 'matching')"""

RENUMBERED_CUSTOMERS = """
    WITH offers AS (
        SELECT l.customer_id, r.customer_id AS candidate,
            count(*) OVER (PARTITION BY r.customer_id) AS claims
        FROM (FROM crm_left ANTI JOIN crm_right USING (customer_id)) l
        LEFT JOIN (FROM crm_right ANTI JOIN crm_left USING (customer_id)) r
            ON nullif(lower(trim(l.full_name)), '') = lower(trim(r.full_name))
            AND l.opened_on = r.opened_on)
    SELECT customer_id, count(candidate) AS candidate_count,
        CASE WHEN candidate_count = 0 THEN 'lost'
            WHEN candidate_count = 1 AND max(claims) = 1 THEN 'renumbered'
            ELSE 'ambiguous' END AS verdict,
        CASE WHEN verdict = 'renumbered' THEN max(candidate) END AS new_customer_id
    FROM offers GROUP BY customer_id"""

MISSING_LINES_BY_PARENT = """
    SELECT order_id, line_number, customer_id, CASE
        WHEN order_id IN (SELECT order_id FROM lines_right) THEN 'order_incomplete'
        WHEN customer_id IN (SELECT customer_id FROM crm_left
            ANTI JOIN crm_right USING (customer_id)) THEN 'customer_missing'
        WHEN customer_id IN (SELECT customer_id FROM crm_left) THEN 'order_missing'
        ELSE 'customer_unknown' END AS cause
    FROM lines_left ANTI JOIN lines_right USING (order_id, line_number)"""

ORPHANED_LINES = """
    WITH orphans AS (
        SELECT 'left' AS side, customer_id FROM lines_left ANTI JOIN crm_left USING (customer_id)
        UNION ALL
        SELECT 'right', customer_id FROM lines_right ANTI JOIN crm_right USING (customer_id))
    SELECT customer_id, count(*) FILTER (side = 'left') AS left_orphans,
        count(*) FILTER (side = 'right') AS right_orphans,
        if(min(side) = max(side), min(side), 'both') AS broken_on
    FROM orphans WHERE customer_id IS NOT NULL GROUP BY customer_id"""

_HIERARCHY_CTES = ", ".join(
    f"""{side}_tree AS (
        SELECT customer_id, customer_id AS {side}_root, 0 AS {side}_depth
        FROM crm_{side} c ANTI JOIN crm_{side} p ON p.customer_id = c.parent_id
        UNION ALL
        SELECT c.customer_id, {side}_root, {side}_depth + 1
        FROM {side}_tree p JOIN crm_{side} c ON c.parent_id = p.customer_id)"""
    for side in ("left", "right")
)

HIERARCHY_ROOT_DIFFERENCES = f"""
    WITH RECURSIVE {_HIERARCHY_CTES}
    SELECT customer_id, left_root, right_root, left_depth, right_depth,
        l.parent_id IS NOT DISTINCT FROM r.parent_id AS inherited
    FROM crm_left l JOIN crm_right r USING (customer_id)
    LEFT JOIN left_tree USING (customer_id) LEFT JOIN right_tree USING (customer_id)
    WHERE left_root IS DISTINCT FROM right_root OR left_depth IS DISTINCT FROM right_depth"""

_CONTACTS = union_all_sql(
    f"SELECT customer_id, '{name}' AS kind, lower(trim({name})) AS contact FROM crm_{side}"
    for name in ("email", "phone")
    for side in ("left", "right")
)

LINKED_EXCEPTION_GROUPS = f"""
    WITH RECURSIVE {CUSTOMERS_CTE},
    contacts AS (
        FROM (SELECT DISTINCT * FROM ({_CONTACTS}) WHERE contact <> '')
        QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 20),
    links AS (
        SELECT a.customer_id AS here, b.customer_id AS there
        FROM contacts a JOIN contacts b USING (kind, contact)),
    reach AS (
        SELECT customer_id, key_status, customer_id AS member FROM customers WHERE changed IS NULL
        UNION SELECT customer_id, key_status, there FROM reach JOIN links ON here = member)
    SELECT reach.customer_id, reach.key_status, min(member) AS group_id, count(*) AS group_size,
        count(changed) AS paired_members
    FROM reach JOIN customers ON customers.customer_id = member GROUP BY ALL"""
