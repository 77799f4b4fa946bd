"""DuckDB SQL equivalents of the jobs in ``preparation``."""

from tieout.jobs.backoffice_sql import DECLARED_KEYS_CTE, RECORDS_CTE

DECLARED_PRIMARY_KEYS = f"WITH {DECLARED_KEYS_CTE} FROM declared"

CATALOG_KEY_AGREEMENT = f"""
    WITH {DECLARED_KEYS_CTE},
    known AS (
        SELECT DISTINCT connection_id, owner_name, table_name, key_columns
        FROM dict_constraints LEFT JOIN declared USING (connection_id, owner_name, table_name))
    SELECT owner_name, table_name,
        array_to_string(l.key_columns, ', ') AS left_key,
        array_to_string(r.key_columns, ', ') AS right_key,
        CASE WHEN r.connection_id IS NULL THEN 'left_only'
            WHEN l.connection_id IS NULL THEN 'right_only'
            WHEN l.key_columns IS NULL THEN 'no_key'
            WHEN l.key_columns IS DISTINCT FROM r.key_columns THEN 'key_mismatch'
            ELSE 'resolved' END AS verdict
    FROM (FROM known WHERE connection_id = 'erp_left') l
    FULL JOIN (FROM known WHERE connection_id = 'erp_right') r USING (owner_name, table_name)"""

TABLE_REPAIR_ORDER = """
    WITH RECURSIVE
    named AS (SELECT *, [connection_id, owner_name, table_name] AS t FROM dict_constraints),
    edges AS (
        SELECT DISTINCT c.t AS child, p.t AS parent FROM named c JOIN named p
            ON p.connection_id = c.connection_id AND p.owner_name = c.r_owner_name
            AND p.constraint_name = c.r_constraint_name
        WHERE c.constraint_type = 'R' AND c.t <> p.t),
    reach AS (
        FROM edges UNION SELECT r.child, e.parent FROM reach r JOIN edges e ON e.child = r.parent),
    stuck AS (
        SELECT child FROM reach WHERE parent IN (SELECT child FROM reach WHERE child = parent)),
    sound AS (FROM edges ANTI JOIN stuck USING (child)),
    paths AS (
        SELECT DISTINCT t, 0 AS steps FROM named ANTI JOIN edges ON child = t
        UNION SELECT child, steps + 1 FROM paths JOIN sound ON parent = t)
    SELECT connection_id, owner_name, table_name,
        (SELECT count(*) FROM edges WHERE child = n.t) AS parent_count,
        (SELECT max(steps) FROM paths WHERE paths.t = n.t) AS wave
    FROM (SELECT DISTINCT connection_id, owner_name, table_name, t FROM named) n"""

STAGE_EXTRACT_CHUNKS = f"WITH {RECORDS_CTE} FROM records"

STAGE_NULL_CLEANUP = """
    SELECT * REPLACE (nullif(book, '') AS book, nullif(account_code, '') AS account_code,
        nullif(memo, '') AS memo, nullif(fx_rate, 'NaN'::DOUBLE) AS fx_rate)
    FROM ledger_left"""
