"""DuckDB reference queries for the jobs in ``ledger``."""

from tieout.jobs.backoffice_sql import (
    NAN_AS_NULL,
    TRIMMED,
    exceeds_tolerance_sql,
    paired,
    differs_sql,
)

_KEY = ["book", "doc_no"]

_POSTINGS_CTE = """
    postings AS (
        SELECT 'left' AS side, * EXCLUDE (value_date) FROM ledger_left
        UNION ALL BY NAME SELECT 'right' AS side, * EXCLUDE (value_date) FROM ledger_right)"""

# Deduplicate each side to one arbitrary row per key; ``n`` is the key's original row count.
_KEY_COUNT_CTES = ", ".join(
    f"""counted_{side} AS (
        SELECT *, count(*) OVER same_key AS n FROM ledger_{side}
        WINDOW same_key AS (PARTITION BY book, doc_no) QUALIFY row_number() OVER same_key = 1)"""
    for side in ("left", "right")
)

_RAW_VALUE_DIFFERENCES = {
    name: differs_sql(name) for name in ("posted_at", "receipt", "tag_list", "origin")
}

DUPLICATE_KEYS = f"""
    WITH {_POSTINGS_CTE}
    SELECT side, book, doc_no, count(*) AS row_count,
        count(DISTINCT (version_no, account_code, amount, posted_at)) AS variant_count,
        (sum(count(*)) OVER (PARTITION BY book, doc_no) - count(*))::BIGINT AS other_side_rows
    FROM postings GROUP BY side, book, doc_no QUALIFY row_count > 1"""

_EXACT_DIFFERENCES = {
    **{name: differs_sql(name) for name in ("version_no", "amount", "control_no")},
    **{name: differs_sql(name, TRIMMED) for name in ("account_code", "memo")},
    "fx_rate": differs_sql("fx_rate", NAN_AS_NULL),
    **_RAW_VALUE_DIFFERENCES,
}

NULLABLE_KEY_STATUS = f"""
    WITH {_KEY_COUNT_CTES}
    SELECT book, doc_no, coalesce(l.n, 0) AS left_rows, coalesce(r.n, 0) AS right_rows,
        if(left_rows > 1 OR right_rows > 1, 'ambiguous', key_status) AS key_status
    FROM ({paired("counted", _KEY, _EXACT_DIFFERENCES)})"""

_TOLERANT_DIFFERENCES = {
    "amount": exceeds_tolerance_sql("amount", 0.0001, "{}::DECIMAL(30,2)"),
    "fx_rate": exceeds_tolerance_sql("fx_rate", 0.0001, NAN_AS_NULL),
    "control_no": exceeds_tolerance_sql("control_no", 0.0001, "{}::DECIMAL(30,0)"),
    **_RAW_VALUE_DIFFERENCES,
}

TYPED_COLUMN_DIFFERENCES = f"""
    WITH {_KEY_COUNT_CTES}
    SELECT book, doc_no, unnest(changed) AS column_name
    FROM ({paired("counted", _KEY, _TOLERANT_DIFFERENCES)}) WHERE l.n = 1 AND r.n = 1"""

ALIGNED_VIEW_COMPARISON = rf"""
    WITH {_KEY_COUNT_CTES},
    spelled AS (
        SELECT book, doc_no, l.value_date AS left_date, r.value_date AS right_text, CASE
            WHEN right_text SIMILAR TO '\d{{4}}-\d\d-\d\d' THEN try_strptime(right_text, '%Y-%m-%d')
            WHEN right_text SIMILAR TO '\d\d\.\d\d\.\d{{4}}'
                THEN try_strptime(right_text, '%d.%m.%Y')
            WHEN right_text SIMILAR TO '\d{{8}}' THEN try_strptime(right_text, '%Y%m%d')
            END AS parsed
        FROM ({paired("counted", _KEY, {})}) WHERE l.n = 1 AND r.n = 1)
    SELECT book, doc_no, left_date, right_text,
        CASE WHEN year(parsed) >= 1 THEN parsed::DATE END AS right_date,
        CASE WHEN right_date IS NULL AND right_text <> '' THEN 'unreadable'
            WHEN left_date IS NULL THEN 'missing_left' WHEN right_date IS NULL THEN 'missing_right'
            ELSE 'different' END AS finding
    FROM spelled WHERE finding = 'unreadable' OR left_date IS DISTINCT FROM right_date"""

_LATEST_VERSION_CTES = ", ".join(f"""latest_{side} AS (
        SELECT book, doc_no, max(version_no) AS version_no,
            list(DISTINCT [trim(account_code), amount::VARCHAR]) AS contents
        FROM (FROM ledger_{side} QUALIFY rank() OVER (PARTITION BY book, doc_no
            ORDER BY version_no DESC NULLS LAST, posted_at DESC NULLS LAST) = 1)
        GROUP BY book, doc_no)""" for side in ("left", "right"))

LATEST_VERSION_COMPARISON = f"""
    WITH {_LATEST_VERSION_CTES}
    SELECT book, doc_no, l.version_no AS left_version, r.version_no AS right_version,
        if(len(l.contents) > 1 OR len(r.contents) > 1, 'ambiguous', key_status) AS key_status
    FROM ({paired("latest", _KEY, dict(contents=differs_sql("contents")))})"""

KEYLESS_ROW_DIFFERENCES = f"""
    WITH {_POSTINGS_CTE}
    SELECT trim(book) AS book, doc_no, version_no, trim(account_code) AS account_code, amount,
        posted_at, count(*) FILTER (side = 'left') AS left_rows,
        count(*) FILTER (side = 'right') AS right_rows
    FROM postings GROUP BY ALL HAVING left_rows <> right_rows"""

CONTROL_TOTALS = f"""
    WITH {_POSTINGS_CTE},
    totals AS (
        SELECT book, account_code, date_trunc('month', posted_at)::DATE AS posting_month,
            count(*) FILTER (side = 'left') AS left_rows,
            count(*) FILTER (side = 'right') AS right_rows,
            coalesce(sum(amount) FILTER (side = 'left'), 0) AS left_amount,
            coalesce(sum(amount) FILTER (side = 'right'), 0) AS right_amount
        FROM postings GROUP BY ALL)
    SELECT *, right_amount - left_amount AS amount_gap,
        CASE WHEN right_rows = 0 THEN 'left_only' WHEN left_rows = 0 THEN 'right_only'
            WHEN left_rows = right_rows AND abs(amount_gap) <= 0.01 THEN 'matching'
            ELSE 'different' END AS group_status
    FROM totals"""

RESPELLED_KEYS = f"""
    WITH statuses AS ({NULLABLE_KEY_STATUS})
    SELECT l.book, l.doc_no, count(*) AS candidate_count,
        CASE WHEN candidate_count = 1
            AND count(*) OVER (PARTITION BY lower(trim(l.book)), l.doc_no) = 1
            THEN min(r.book) END AS right_book
    FROM statuses l JOIN statuses r
        ON nullif(lower(trim(l.book)), '') = lower(trim(r.book)) AND l.doc_no = r.doc_no
    WHERE l.key_status = 'left_only' AND r.key_status = 'right_only' GROUP BY l.book, l.doc_no"""

_CANDIDATE_KEY_COLUMNS = [
    "book",
    "doc_no",
    "version_no",
    "account_code",
    "amount",
    "control_no",
    "posted_at",
]

MINIMAL_UNIQUE_KEYS = f"""
    WITH {_POSTINGS_CTE},
    combinations AS (
        SELECT DISTINCT side, [{", ".join(f"{name}::VARCHAR" for name in _CANDIDATE_KEY_COLUMNS)}] AS v
        FROM postings),
    sets AS (
        SELECT mask, [n + 1 FOR n IN range(7) IF mask & (1 << n) > 0] AS places
        FROM range(1, 128) masks(mask)),
    counted AS (
        SELECT mask, places, list_select(v, places), count(*) FILTER (side = 'left') AS l,
            count(*) FILTER (side = 'right') AS r
        FROM combinations, sets GROUP BY ALL),
    unique_sets AS (
        SELECT mask, places, count(*) FILTER (l > 0 AND r > 0) AS shared_keys
        FROM counted GROUP BY ALL HAVING max(greatest(l, r)) = 1
        UNION ALL SELECT mask, places, 0 FROM sets WHERE NOT EXISTS (FROM postings))
    SELECT array_to_string(list_select({_CANDIDATE_KEY_COLUMNS}, places), ',') AS key_columns,
        len(places)::INT AS column_count, shared_keys
    FROM unique_sets u
    WHERE NOT EXISTS (FROM unique_sets s WHERE s.mask <> u.mask AND s.mask & u.mask = s.mask)"""
