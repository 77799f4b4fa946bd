"""DuckDB reference queries for the jobs in ``evidence``."""

from tieout.jobs.backoffice_sql import (
    CRM_DIFFERENCES,
    CUSTOMERS_CTE,
    SUMMARY_METRICS,
    LINE_DIFFERENCES,
    LINES,
    paired,
    union_all_sql,
)

COMPARISON_SUMMARY = f"WITH {LINES} SELECT {SUMMARY_METRICS} FROM lines"

CRM_KEY_STATUS = f"""
    WITH {CUSTOMERS_CTE}
    SELECT customer_id, key_status, len(changed)::INT AS changed_count FROM customers"""

CHANGED_COLUMNS = f"""
    WITH {CUSTOMERS_CTE}
    SELECT column_name, list_position({list(CRM_DIFFERENCES)}, column_name) + 1 AS ordinal,
        count(*) AS difference_count
    FROM (SELECT unnest(changed) AS column_name FROM customers) GROUP BY column_name"""

KEYS_ONLY_COMPARISON = f"SELECT {SUMMARY_METRICS} FROM ({paired('lines', ['order_id', 'line_number'], {})})"

LEFT_ONLY_ROWS = "FROM lines_left ANTI JOIN lines_right USING (order_id, line_number)"

RIGHT_ONLY_ROWS = """
    SELECT * REPLACE (nullif(risk_score, 'NaN'::DOUBLE) AS risk_score)
    FROM crm_right ANTI JOIN crm_left USING (customer_id)"""

NUMERIC_COLUMN_DIFFERENCES = f"""
    SELECT customer_id, l.balance AS left_value, r.balance AS right_value
    FROM crm_left l JOIN crm_right r USING (customer_id) WHERE {CRM_DIFFERENCES["balance"]}"""

TEXT_COLUMN_DIFFERENCES = f"""
    SELECT customer_id, l.full_name AS left_value, r.full_name AS right_value
    FROM crm_left l JOIN crm_right r USING (customer_id) WHERE {CRM_DIFFERENCES["full_name"]}"""

_STRING_CAST_TEMPLATES = dict.fromkeys(LINE_DIFFERENCES, "{}::VARCHAR")
_STRING_CAST_TEMPLATES["ordered_at"] = "strftime({}, '%Y-%m-%d %H:%M:%S.%f')"

CHANGED_CELLS_EXPORT = f"WITH {LINES} " + union_all_sql(
    f"""SELECT order_id, line_number, '{name}' AS column_name,
        {template.format(f"l.{name}")} AS left_value, {template.format(f"r.{name}")} AS right_value
    FROM lines WHERE '{name}' IN changed"""
    for name, template in _STRING_CAST_TEMPLATES.items()
)

CAPPED_EVIDENCE = f"""
    WITH {LINES},
    listed AS (
        SELECT order_id, line_number, unnest(CASE key_status WHEN 'left_only' THEN ['Left only']
            WHEN 'right_only' THEN ['Right only'] ELSE changed END) AS sheet_name
        FROM lines)
    SELECT sheet_name,
        row_number() OVER (PARTITION BY sheet_name ORDER BY order_id, line_number)::INT AS row_no,
        order_id, line_number, count(*) OVER (PARTITION BY sheet_name) AS total_rows
    FROM listed QUALIFY row_no <= 1000"""

REPORT_DASHBOARD = f"""
    WITH figures AS ({COMPARISON_SUMMARY}),
    shown AS (
        SELECT unnest(range(1, 8))::INT AS ordinal,
            unnest(['Left rows', 'Right rows', 'Matched keys', 'Exact-row match rate',
                'Changed matched rows', 'Left only', 'Right only']) AS label,
            unnest([left_total, right_total, matched_keys, exact_match_rate, changed_rows,
                left_only, right_only]) AS metric_value,
            state
        FROM figures)
    SELECT ordinal, if(ordinal <= 4, 'Row coverage', 'Exceptions') AS metric_group, label,
        metric_value,
        if(ordinal = 4, printf('%.2f%%', 100 * metric_value), printf('%,d', metric_value::BIGINT))
            AS display,
        state
    FROM shown"""

REPORT_EVIDENCE_SETS = f"""
    WITH {CUSTOMERS_CTE},
    changed AS ({CHANGED_COLUMNS}),
    sets(sheet_name, ordinal, total_rows) AS (
        SELECT 'Summary', 1, 1
        UNION ALL SELECT 'Changed columns', 2, count(*) FROM changed
        UNION ALL SELECT 'Left only', 3, count(*) FROM customers WHERE key_status = 'left_only'
        UNION ALL SELECT 'Right only', 4, count(*) FROM customers WHERE key_status = 'right_only'
        UNION ALL
        SELECT column_name, 4 + row_number() OVER (ORDER BY ordinal), difference_count FROM changed)
    SELECT sheet_name, ordinal::INT AS ordinal, total_rows,
        if(ordinal <= 2, total_rows, least(total_rows, 100)) AS written_rows,
        written_rows < total_rows AS truncated
    FROM sets"""
