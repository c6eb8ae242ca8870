"""DuckDB reference queries over the input tables. Tests compare each stream's final output against them."""

from tablesmith.plans.courses.sql import FINAL_STATE_CTES, ALL_RULES_CTES
from tablesmith.plans.prices.sql import OWN_LINES_CTES
from tablesmith.plans.tags.sql import FILE_CTES

STREAM_GUARDED_INGEST = f"""
WITH {ALL_RULES_CTES}, logged AS (
    SELECT change_id, row_number() OVER (PARTITION BY target ORDER BY change_id) AS log_id FROM accepted
)
SELECT change_id, target, log_id IS NOT NULL AS accepted, log_id FROM inserts LEFT JOIN logged USING (change_id)
"""

STREAM_COURSE_CHANGES = f"""
WITH RECURSIVE {FINAL_STATE_CTES}
SELECT change_id, target, aid, module_number FROM remaining
"""

STREAM_PRICE_ADJUSTMENTS = f"""
WITH RECURSIVE {OWN_LINES_CTES}
SELECT request_id, track_id, amount, track_price, line_price FROM commits
"""

STREAM_AUTHOR_CAP = """
WITH pairs AS (
    SELECT module_number, aid, min(change_id) AS change_id
    FROM course_changes
    WHERE action = 'insert' AND target = 'link' AND aid IS NOT NULL AND module_number IS NOT NULL
    GROUP BY ALL
)
SELECT module_number, (row_number() OVER (PARTITION BY module_number ORDER BY change_id))::INT AS place, aid, change_id
FROM pairs
QUALIFY place <= 5
"""

STREAM_DAILY_REQUESTS = """
SELECT requested_at::DATE AS day, count(*) AS requests, count(*) FILTER (amount > 0) AS raises,
    count(*) FILTER (amount < 0) AS cuts,
    count(*) FILTER (track_id IS NULL OR invoice_line_id IS NULL OR amount IS NULL) AS incomplete,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS net_amount
FROM (SELECT DISTINCT * FROM price_requests)
GROUP BY ALL
"""

STREAM_VOLUME_DISCOUNT = """
SELECT invoice_id, coalesce(sum(quantity), 0)::BIGINT AS units,
    (total * CASE WHEN units > 10 THEN 0.9 ELSE 1.0 END)::DECIMAL(12, 3) AS disc_price
FROM invoices LEFT JOIN invoice_items USING (invoice_id)
GROUP BY invoice_id, total
"""

STREAM_TAG_STORE = f"""
WITH {FILE_CTES}
SELECT tag, name, file_id, octet_length(content) AS size, sha256(content) AS digest
FROM offered
QUALIFY row_number() OVER (PARTITION BY tag, name ORDER BY modified_at, file_id) = 1
"""
