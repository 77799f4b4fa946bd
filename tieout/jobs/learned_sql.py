"""DuckDB reference queries for the jobs in ``learned`` that have a closed-form solution."""

LEARNED_AMOUNT_CONVERSION = """
    SELECT l.currency, count(*) AS pair_count,
        CASE WHEN count(DISTINCT l.amount) > 1 THEN regr_slope(r.amount, l.amount) END AS slope,
        CASE WHEN slope IS NOT NULL THEN regr_intercept(r.amount, l.amount) END AS intercept,
        CASE WHEN slope IS NOT NULL AND count(DISTINCT r.amount) > 1
            THEN corr(r.amount, l.amount) ^ 2 END AS r_squared
    FROM lines_left l JOIN lines_right r USING (order_id, line_number)
    WHERE l.amount <> r.amount GROUP BY l.currency"""
