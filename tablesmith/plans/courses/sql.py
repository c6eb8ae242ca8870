"""Reference DuckDB SQL over the input tables. Tests compare its results with those of the course queries."""

_INSERTS = """
inserts AS (
    SELECT DISTINCT * FROM course_changes WHERE action = 'insert' AND target IN ('author', 'module', 'link')
), keyed AS (
    SELECT *, CASE target WHEN 'author' THEN aid::VARCHAR WHEN 'module' THEN module_number
        ELSE aid::VARCHAR || ' ' || module_number END AS own_key
    FROM inserts
    WHERE own_key IS NOT NULL
)"""


def build_accepted_inserts_ctes(email_pattern: str, author_cap: str) -> str:
    """Build CTEs ending in ``accepted``: the inserts that pass validation when applied sequentially."""
    return f"""{_INSERTS}, parents AS (
    SELECT * FROM keyed
    WHERE (target = 'module' AND title IS NOT NULL AND length_min IS NOT NULL)
        OR (target = 'author' AND author_name IS NOT NULL AND email LIKE '{email_pattern}'
            AND affiliation IN ('PT', 'FT', 'Contract'))
    QUALIFY row_number() OVER (PARTITION BY target, own_key ORDER BY change_id) = 1
), pairs AS (
    SELECT l.* FROM keyed l
    JOIN parents a ON a.target = 'author' AND a.aid = l.aid AND a.change_id < l.change_id
    JOIN parents m ON m.target = 'module' AND m.module_number = l.module_number AND m.change_id < l.change_id
    WHERE l.target = 'link'
    QUALIFY row_number() OVER (PARTITION BY l.own_key ORDER BY l.change_id) = 1
), accepted AS (
    SELECT * FROM parents
    UNION ALL
    SELECT * FROM pairs
    QUALIFY (row_number() OVER (PARTITION BY module_number ORDER BY change_id) > {author_cap}) IS NOT TRUE
)"""


ALL_RULES_CTES = build_accepted_inserts_ctes("%_@__%.__%", "5")

CREATE_COURSE_TABLES = f"""
WITH {build_accepted_inserts_ctes("%", "NULL")}
SELECT change_id, target, aid, author_name, email, affiliation FROM accepted WHERE target = 'author'
UNION ALL BY NAME
SELECT change_id, target, module_number, title, length_min FROM accepted WHERE target = 'module'
UNION ALL BY NAME
SELECT change_id, target, aid, module_number FROM accepted WHERE target = 'link'
"""

AUDIT_INSERTS = f"""
WITH {ALL_RULES_CTES}
SELECT target, row_number() OVER (PARTITION BY target ORDER BY change_id) AS log_id,
    date_trunc('second', issued_at) AS log_time,
    CASE target WHEN 'author' THEN aid::VARCHAR || '-' || author_name WHEN 'module' THEN module_number || '-' || title
        ELSE aid::VARCHAR || '-' || module_number END AS log_info
FROM accepted
"""

QUARANTINE_BAD_INSERTS = f"""
WITH {ALL_RULES_CTES}, filled AS (
    SELECT module_number, max(change_id) AS filled_by FROM accepted WHERE target = 'link' GROUP BY 1 HAVING count(*) = 5
)
SELECT change_id, target, CASE
    WHEN target = 'author' AND email NOT LIKE '%_@__%.__%' THEN 'bad_email'
    WHEN target = 'link' AND filled_by < change_id THEN 'module_full'
    WHEN own_key IS NULL OR (target = 'author' AND author_name || email || affiliation IS NULL)
        OR (target = 'module' AND title || length_min IS NULL) THEN 'missing_value'
    WHEN taken_by < change_id THEN 'duplicate_key'
    ELSE 'unknown_reference'
END AS reason
FROM inserts
LEFT JOIN (SELECT change_id, own_key FROM keyed) USING (change_id)
LEFT JOIN (SELECT target, own_key, change_id AS taken_by FROM accepted) USING (target, own_key)
LEFT JOIN filled USING (module_number)
WHERE taken_by IS DISTINCT FROM change_id
"""

# Whether a row passes the row-level checks, which need no table lookups.
_IS_VALID = """(CASE target
    WHEN 'author' THEN aid IS NOT NULL AND author_name IS NOT NULL AND email LIKE '%_@__%.__%'
        AND affiliation IN ('PT', 'FT', 'Contract')
    WHEN 'module' THEN module_number IS NOT NULL AND title IS NOT NULL AND length_min IS NOT NULL
    WHEN 'link' THEN aid IS NOT NULL AND module_number IS NOT NULL
END IS TRUE)"""

# A row acquires one of a resource's ``room`` slots or, if ``room`` is 0, requires the resource to be held already.
# Each statement is re-evaluated against the outcomes of earlier statements until they reach a fixed point.
INSERT_WHOLE_STATEMENTS = f"""
WITH RECURSIVE {_INSERTS}, claims AS MATERIALIZED (
    SELECT statement_id, change_id, turn, {_IS_VALID} AS sound, unnest(CASE target
        WHEN 'author' THEN [('author ' || aid, 1)]
        WHEN 'module' THEN [('module ' || module_number, 1)]
        ELSE [('author ' || aid, 0), ('module ' || module_number, 0), ('place on ' || module_number, 5),
            ('link ' || aid || ' ' || module_number, 1)]
    END::STRUCT(resource VARCHAR, room INT)[], recursive := TRUE)
    FROM (SELECT *, min(change_id) OVER (PARTITION BY statement_id) AS turn FROM inserts)
), outcomes(statement_id, failed_change_id) USING KEY (statement_id) AS (
    SELECT statement_id, min(change_id) FILTER (NOT sound) FROM claims GROUP BY 1
    UNION ALL
    SELECT statement_id, min(change_id) FILTER (NOT sound OR if(room = 0, taken = 0, taken > room)) AS failing
    FROM (
        SELECT *, count(*) FILTER (room > 0) OVER (PARTITION BY resource, turn ORDER BY change_id)
            + count(*) FILTER (room > 0 AND failed_change_id IS NULL) OVER (PARTITION BY resource ORDER BY turn)
            - count(*) FILTER (room > 0 AND failed_change_id IS NULL) OVER (PARTITION BY resource, turn) AS taken
        FROM claims JOIN recurring.outcomes USING (statement_id)
    )
    GROUP BY statement_id, failed_change_id
    HAVING failing IS DISTINCT FROM failed_change_id
)
SELECT statement_id, count(*) AS row_count, failed_change_id IS NULL AS committed, failed_change_id
FROM inserts JOIN outcomes USING (statement_id)
GROUP BY statement_id, failed_change_id
"""

# CTEs ending in ``lives``: each accepted author and module, with ``until`` set to the change that deletes it, if any.
_LIFETIME_CTES = f"""changes AS (
    SELECT DISTINCT *, {_IS_VALID} AS sound FROM course_changes
), lives AS MATERIALIZED (
    SELECT * FROM (
        SELECT *, if(target = 'author', aid::VARCHAR, module_number) AS own_key, min(change_id)
            FILTER (action = 'delete') OVER (PARTITION BY target, own_key ORDER BY change_id DESC) AS until
        FROM changes
        WHERE target IN ('author', 'module')
    )
    WHERE action = 'insert' AND sound
    QUALIFY change_id = min(change_id) OVER (PARTITION BY target, own_key, until)
)"""

# CTEs ending in ``remaining``: the rows left after all inserts and deletes. Links are re-evaluated to a fixed point.
FINAL_STATE_CTES = f"""{_LIFETIME_CTES}, offers AS MATERIALIZED (
    SELECT l.change_id, l.aid, l.module_number, least(a.until, m.until) AS until
    FROM changes l
    JOIN lives a ON a.target = 'author' AND a.aid = l.aid AND a.change_id < l.change_id
    JOIN lives m ON m.target = 'module' AND m.module_number = l.module_number AND m.change_id < l.change_id
    WHERE l.action = 'insert' AND l.target = 'link' AND (least(a.until, m.until) < l.change_id) IS NOT TRUE
), verdicts(change_id, admitted) USING KEY (change_id) AS (
    SELECT change_id, FALSE FROM offers
    UNION ALL
    SELECT o.change_id, NOT o.admitted
    FROM (SELECT * FROM offers JOIN recurring.verdicts USING (change_id)) o
    LEFT JOIN (SELECT * FROM offers JOIN recurring.verdicts USING (change_id) WHERE admitted) held
        ON held.module_number = o.module_number AND held.change_id < o.change_id
        AND coalesce(held.until, o.change_id) >= o.change_id
    GROUP BY o.change_id, o.admitted
    HAVING o.admitted <> (count(held.aid) < 5 AND count(*) FILTER (held.aid = o.aid) = 0)
), remaining AS (
    SELECT change_id, target, aid, author_name FROM lives WHERE target = 'author' AND until IS NULL
    UNION ALL BY NAME
    SELECT change_id, target, module_number, title, length_min FROM lives WHERE target = 'module' AND until IS NULL
    UNION ALL BY NAME
    SELECT change_id, 'link' AS target, aid, module_number
    FROM offers JOIN verdicts USING (change_id)
    WHERE admitted AND until IS NULL
)"""

MODULE_ROSTERS = f"""
WITH RECURSIVE {FINAL_STATE_CTES}, named AS (
    SELECT l.module_number, aid, a.author_name
    FROM remaining l JOIN remaining a USING (aid)
    WHERE l.target = 'link' AND a.target = 'author'
)
SELECT module_number, title, length_min, count(aid)::INT AS author_count,
    coalesce(list(aid ORDER BY aid) FILTER (aid IS NOT NULL), []) AS aids,
    coalesce(list(author_name ORDER BY aid) FILTER (aid IS NOT NULL), []) AS author_names
FROM (SELECT module_number, title, length_min FROM remaining WHERE target = 'module')
LEFT JOIN named USING (module_number)
GROUP BY ALL
"""

UPDATE_COURSE_AUTHORS = f"""
WITH {_LIFETIME_CTES}, updates AS (
    SELECT aid, count(*) FILTER (sound) AS applied, count(*) FILTER (NOT sound) AS refused,
        max(change_id) FILTER (sound) AS last_applied
    FROM changes
    WHERE action = 'update' AND target = 'author'
    GROUP BY aid
)
SELECT c.aid, c.author_name, c.email, c.affiliation, coalesce(applied, 0) AS applied, coalesce(refused, 0) AS refused
FROM lives a LEFT JOIN updates USING (aid) JOIN changes c ON c.change_id = coalesce(last_applied, a.change_id)
WHERE a.target = 'author' AND a.until IS NULL
"""

CHECK_REQUIRED_VALUES = f"""
WITH {_INSERTS}, gaps AS (
    SELECT change_id, target, unnest([
        CASE WHEN target <> 'module' AND aid IS NULL THEN 'aid' END,
        CASE WHEN target = 'author' AND author_name IS NULL THEN 'author_name' END,
        CASE WHEN target = 'author' AND email IS NULL THEN 'email' END,
        CASE WHEN target = 'author' AND affiliation IS NULL THEN 'affiliation' END,
        CASE WHEN target <> 'author' AND module_number IS NULL THEN 'module_number' END,
        CASE WHEN target = 'module' AND title IS NULL THEN 'title' END,
        CASE WHEN target = 'module' AND length_min IS NULL THEN 'length_min' END
    ]) AS column_name
    FROM inserts
)
SELECT change_id, column_name, target FROM gaps WHERE column_name IS NOT NULL
"""

CHECK_EMAILS = rf"""
WITH {_INSERTS}
SELECT change_id, aid, email FROM inserts WHERE target = 'author' AND NOT regexp_full_match(email, '(?s).+@..+\...+')
"""

CHECK_PRIMARY_KEYS = f"""
WITH {_INSERTS}, holders AS (
    SELECT *, min(change_id) FILTER (issued_at < '2024-07-01') OVER same_key AS first_stored,
        min(change_id) OVER same_key AS first_of_all
    FROM keyed
    WINDOW same_key AS (PARTITION BY target, own_key)
)
SELECT change_id, target, CASE WHEN first_stored IS NULL THEN 'repeated_in_batch' ELSE 'already_stored' END AS problem,
    coalesce(first_stored, first_of_all) AS first_change_id
FROM holders
WHERE issued_at >= '2024-07-01' AND first_change_id <> change_id
"""

CHECK_FOREIGN_KEYS = f"""
WITH {_INSERTS}, wanted(change_id, parent, column_name, value) AS (
    SELECT change_id, 'author', 'aid', aid::VARCHAR FROM inserts WHERE target = 'link'
    UNION ALL
    SELECT change_id, 'module', 'module_number', module_number FROM inserts WHERE target = 'link'
), arrivals(parent, value, arrival) AS (
    SELECT target, own_key, min(change_id) FROM keyed GROUP BY ALL
)
SELECT change_id, column_name, value, arrival IS NOT NULL AS arrives_later
FROM wanted LEFT JOIN arrivals USING (parent, value)
WHERE value IS NOT NULL AND (arrival < change_id) IS NOT TRUE
UNION ALL
SELECT change_id, 'affiliation', affiliation, FALSE
FROM inserts
WHERE target = 'author' AND affiliation NOT IN ('PT', 'FT', 'Contract')
"""

CHECK_AUTHOR_CAP = f"""
WITH {_INSERTS}, pairs AS (
    SELECT aid, module_number, min(change_id) AS change_id, bool_or(issued_at < '2024-07-01') AS is_stored
    FROM keyed
    WHERE target = 'link'
    GROUP BY ALL
)
SELECT change_id, module_number, aid,
    row_number() OVER (PARTITION BY module_number ORDER BY is_stored DESC, change_id) AS place, place <= 5 AS accepted
FROM pairs
QUALIFY NOT is_stored
"""

CASCADE_DELETE = f"""
WITH {_INSERTS}, deletes AS (
    SELECT * FROM course_changes WHERE action = 'delete'
), authors AS (
    SELECT DISTINCT aid, aid IN (SELECT aid FROM deletes WHERE target = 'author') AS gone
    FROM keyed
    WHERE target = 'author'
), modules AS (
    SELECT DISTINCT module_number, module_number IN (SELECT module_number FROM deletes WHERE target = 'module') AS gone
    FROM keyed
    WHERE target = 'module'
)
SELECT 'author' AS target, aid, NULL AS module_number, CASE WHEN gone THEN 'deleted' ELSE 'kept' END AS fate
FROM authors
UNION
SELECT 'module', NULL, module_number, CASE WHEN gone THEN 'deleted' ELSE 'kept' END
FROM modules
UNION
SELECT 'link', aid, module_number, CASE WHEN authors.gone OR modules.gone THEN 'cascaded' ELSE 'kept' END
FROM keyed JOIN authors USING (aid) JOIN modules USING (module_number)
WHERE target = 'link'
"""
