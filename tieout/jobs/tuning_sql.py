"""DuckDB SQL equivalents of the jobs in ``tuning``."""

from tieout.jobs.backoffice_sql import (
    CRM_DIFFERENCES,
    TRIMMED_LOWERCASE,
    NAN_AS_NULL,
    TRIMMED,
    exceeds_tolerance_sql,
    paired,
    differs_sql,
    union_all_sql,
)

_TEXT_COLUMNS = ("full_name", "email", "phone", "country", "account_status", "notes")
_CRM_JOIN = "crm_left l JOIN crm_right r USING (customer_id)"

COLUMN_PROFILES = union_all_sql(
    f"""SELECT '{side}' AS side, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count, count(*) FILTER ({name} = '') AS empty_count,
        count(*) FILTER ({name} <> trim({name})) AS padded_count,
        count(DISTINCT {name}) AS distinct_count, max(length({name}))::INT AS max_length,
        coalesce(sum(strlen({name})), 0)::BIGINT AS total_bytes
    FROM crm_{side}"""
    for side, names in (
        ("left", (*_TEXT_COLUMNS, "legacy_code")),
        ("right", _TEXT_COLUMNS),
    )
    for name in names
)

AMOUNT_DISTRIBUTION_SHIFT = """
    WITH amounts AS (
        SELECT currency, amount, 1 AS l, 0 AS r FROM lines_left
        UNION ALL SELECT currency, amount, 0, 1 FROM lines_right),
    shares AS (
        SELECT *,
            sum(l) OVER up_to / sum(l) OVER whole - sum(r) OVER up_to / sum(r) OVER whole AS gap
        FROM amounts WHERE amount IS NOT NULL
        WINDOW whole AS (PARTITION BY currency), up_to AS (PARTITION BY currency ORDER BY amount))
    SELECT currency, sum(l)::BIGINT AS left_rows, sum(r)::BIGINT AS right_rows,
        max(abs(gap)) AS max_share_gap
    FROM shares GROUP BY currency HAVING left_rows > 0 AND right_rows > 0"""

_TEXT_RULE_TEMPLATES = {
    (True, True): TRIMMED,
    (True, False): TRIMMED_LOWERCASE,
    (False, True): "{}",
    (False, False): "lower({})",
}

TEXT_RULE_MATRIX = union_all_sql(
    f"""SELECT '{name}' AS column_name, {trim} AS trim_strings, {case_sensitive} AS case_sensitive,
        count(*) AS difference_count
    FROM {_CRM_JOIN} WHERE {differs_sql(name, template)}"""
    for name in _TEXT_COLUMNS
    for (trim, case_sensitive), template in _TEXT_RULE_TEMPLATES.items()
)

_NUMERIC_TEMPLATES = {
    "credit_limit": "{}",
    "balance": "{}::DECIMAL(30,6)",
    "risk_score": NAN_AS_NULL,
}

TOLERANCE_SWEEP = union_all_sql(
    f"""SELECT '{name}' AS column_name, '{label}' AS tolerance_label, count(*) AS difference_count
    FROM {_CRM_JOIN} WHERE {differs_sql(name, template) if label == "none" else exceeds_tolerance_sql(name, label, template)}"""
    for name, template in _NUMERIC_TEMPLATES.items()
    for label in ("none", "0", "0.0001", "0.01", "1", "100")
)

_ALL_DIFFERENCES = {
    **CRM_DIFFERENCES,
    "last_updated_at": differs_sql("last_updated_at"),
}

EXCLUSION_IMPACT = f"WITH p AS ({paired('crm', ['customer_id'], _ALL_DIFFERENCES)}) " + union_all_sql(
    f"""SELECT '{name}' AS column_name, count(*) FILTER ('{name}' IN changed) AS difference_count,
        count(*) FILTER (changed = ['{name}']) AS sole_count,
        coalesce(avg(if(changed = [] OR changed = ['{name}'], 1, 0)), 1) AS rate_if_excluded
    FROM p"""
    for name in _ALL_DIFFERENCES
)
