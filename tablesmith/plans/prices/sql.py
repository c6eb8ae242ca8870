"""What the price queries return, stated in DuckDB SQL over the input tables. Tests compare the two."""


def build_committed_requests_ctes(line_condition: str) -> str:
    """Recursive table expressions that end in ``commits``: the requests that commit, with the prices that they leave.

    Every request is judged against the earlier ones' verdicts again and again. Only the verdicts of one walk in order
    can no longer change.
    """
    return f"""requests AS (
    SELECT DISTINCT * FROM price_requests
), viable AS MATERIALIZED (
    SELECT r.*, t.unit_price AS track_start, i.unit_price AS line_start
    FROM requests r JOIN tracks t USING (track_id) JOIN invoice_items i USING (invoice_line_id)
    WHERE amount + t.unit_price + i.unit_price IS NOT NULL AND {line_condition}
), verdicts(request_id, committed) USING KEY (request_id) AS (
    SELECT request_id, TRUE FROM viable
    UNION ALL
    SELECT request_id, NOT committed
    FROM (SELECT *, if(committed, amount, 0) AS added FROM viable JOIN recurring.verdicts USING (request_id))
    QUALIFY committed <> (amount - added + least(
        track_start + sum(added) OVER (PARTITION BY track_id ORDER BY request_id),
        line_start + sum(added) OVER (PARTITION BY invoice_line_id ORDER BY request_id)
    ) >= 0)
), commits AS (
    SELECT viable.*, requested_at::DATE AS change_date, row_number() OVER (ORDER BY request_id) AS change_id,
        (track_start + sum(amount) OVER (PARTITION BY track_id ORDER BY request_id))::DECIMAL(18, 2) AS track_price,
        (line_start + sum(amount) OVER (PARTITION BY invoice_line_id ORDER BY request_id))::DECIMAL(18, 2) AS line_price
    FROM viable JOIN verdicts USING (request_id)
    WHERE committed
)"""


ANY_LINE_CTES = build_committed_requests_ctes("TRUE")
OWN_LINES_CTES = build_committed_requests_ctes("i.track_id = r.track_id")

ADJUST_PRICES = f"""
WITH RECURSIVE {ANY_LINE_CTES}
SELECT request_id, change_id IS NOT NULL AS committed, track_price, line_price, change_id
FROM requests LEFT JOIN commits USING (request_id)
"""

ADJUST_OWN_LINES = f"""
WITH RECURSIVE {OWN_LINES_CTES}
SELECT 'track' AS kind, track_id AS id, track_start AS old_price, arg_max(track_price, change_id) AS new_price,
    count(*) AS commits
FROM commits
GROUP BY ALL
UNION ALL
SELECT 'line', invoice_line_id, line_start, arg_max(line_price, change_id), count(*) FROM commits GROUP BY ALL
"""

PRICE_CHANGE_JOURNAL = f"WITH RECURSIVE {ANY_LINE_CTES} SELECT change_id, track_id, amount, change_date FROM commits"

RECONCILE_PRICES = f"""
WITH RECURSIVE {ANY_LINE_CTES}
SELECT 'tracks' AS table_name, (SELECT count(*) FROM tracks) AS row_count, count(DISTINCT track_id) AS journaled_rows,
    0::BIGINT AS mismatches
FROM commits
UNION ALL
SELECT 'invoice_items', (SELECT count(*) FROM invoice_items), count(DISTINCT invoice_line_id), 0 FROM commits
"""

TRACK_PRICE_HISTORY = f"""
WITH RECURSIVE {ANY_LINE_CTES}
SELECT track_id, date_trunc('month', change_date)::DATE AS month, count(*) AS changes,
    sum(amount)::DECIMAL(18, 2) AS net_amount,
    (track_start + sum(sum(amount)) OVER (PARTITION BY track_id ORDER BY month))::DECIMAL(18, 2) AS closing_price
FROM commits
GROUP BY track_id, track_start, month
"""

UPDATE_PRICES_BY_KEY = """
SELECT track_id, unit_price AS old_price, (unit_price + coalesce(sum(amount), 0))::DECIMAL(18, 2) AS new_price,
    count(amount) AS matched
FROM tracks LEFT JOIN (SELECT DISTINCT * FROM price_requests) USING (track_id)
GROUP BY track_id, unit_price
"""

CHECK_PRICE_REQUESTS = """
SELECT request_id,
    CASE
        WHEN amount IS NULL THEN 'no_amount'
        WHEN t.track_id IS NULL THEN 'no_track'
        WHEN i.invoice_line_id IS NULL THEN 'no_line'
        WHEN t.unit_price IS NULL OR i.unit_price IS NULL THEN 'no_price'
        WHEN t.unit_price + amount < 0 OR i.unit_price + amount < 0 THEN 'negative'
        ELSE 'ok'
    END AS verdict,
    (CASE WHEN verdict = 'ok' THEN t.unit_price + amount END)::DECIMAL(18, 2) AS track_price,
    (CASE WHEN verdict = 'ok' THEN i.unit_price + amount END)::DECIMAL(18, 2) AS line_price,
    count(r.track_id) OVER (PARTITION BY r.track_id) <= 1
        AND count(r.invoice_line_id) OVER (PARTITION BY r.invoice_line_id) <= 1 AS independent
FROM (SELECT DISTINCT * FROM price_requests) r
LEFT JOIN tracks t ON t.track_id = r.track_id
LEFT JOIN invoice_items i ON i.invoice_line_id = r.invoice_line_id
"""
