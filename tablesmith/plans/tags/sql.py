"""What the tag queries return, stated in DuckDB SQL over the input tables. Tests compare the two."""

# Common table expressions: every file ``described``, and each storable file ``offered`` under its tags.
FILE_CTES = r"""
split AS (
    SELECT *, string_split(regexp_replace(regexp_replace(file_name, ' \z', ''), '\.[^ ]*\z', ''), ' ') AS words
    FROM tagged_files
), tagged AS (
    SELECT *, list_filter(
        list_transform(words[2:], lambda word: string_split(word, '#')[-1]),
        lambda tag: tag <> '' AND contains(file_name, '#')
    ) AS tags
    FROM split
), described AS (
    SELECT *,
        translate(
            list_reduce(tags, lambda rest, tag: regexp_replace(rest, regexp_escape('#' || tag), ''), file_name),
            ' #', ''
        ) AS name,
        CASE WHEN len(tags) = 0 THEN 'no_tags' WHEN name = '' OR name LIKE '.%' THEN 'blank_name' END AS reason
    FROM tagged
), offered AS (
    SELECT *, unnest(list_distinct(tags)) AS tag FROM described WHERE reason IS NULL
), objects AS (
    SELECT * FROM offered QUALIFY row_number() OVER (PARTITION BY tag, name ORDER BY folder, file_name, file_id) = 1
)"""

EXTRACT_TAGS = f"""
WITH {FILE_CTES}
SELECT file_id, generate_subscripts(tags, 1)::INT AS position, '#' || unnest(tags) AS hashtag FROM tagged
"""

INGEST_MANIFEST = f"""
WITH {FILE_CTES}
SELECT file_id, name, array_to_string(tags, ', ') AS tags FROM described WHERE reason IS NULL
"""

REJECT_BAD_NAMES = f"""
WITH {FILE_CTES}
SELECT file_id, folder, file_name, reason FROM described WHERE reason IS NOT NULL
"""

STORE_FILES_BY_TAG = f"""
WITH {FILE_CTES}
SELECT tag, name, tag || '/' || name AS path, file_id, octet_length(content) AS size, sha256(content) AS digest
FROM objects
"""

FETCH_TAG_OBJECTS = f"""
WITH {FILE_CTES}
SELECT tag, name, tag || '/' || name AS path, octet_length(content) AS size, content
FROM objects
WHERE tag IN ('007', 'k++', 'a=b', '50%', '[old]', 'null', '_inbox', 'no-such-tag')
    OR tag = (SELECT tag FROM objects GROUP BY tag ORDER BY count(*) DESC, tag LIMIT 1)
"""

RESET_TAG_STORE = f"""
WITH {FILE_CTES}
SELECT unnest(['loaded', 'created_again', 'reloaded']) AS stage, count(DISTINCT tag) AS tags, count(*) AS objects,
    coalesce(sum(octet_length(content)), 0)::BIGINT AS bytes, TRUE AS root_exists
FROM objects
UNION ALL
SELECT unnest(['created', 'cleared']), 0, 0, 0, TRUE
"""

TAG_INDEX = f"""
WITH {FILE_CTES}
SELECT f.file_id, tag, tag || '/' || name AS path, o.file_id AS stored_file_id,
    CASE WHEN f.file_id = o.file_id THEN 'stored' WHEN f.content = o.content THEN 'same_content' ELSE 'lost' END
        AS status
FROM offered f JOIN objects o USING (tag, name)
"""

TAG_USAGE = f"""
WITH {FILE_CTES}
SELECT tag, count(*) AS files, count(o.name) AS objects, sum(octet_length(o.content))::BIGINT AS bytes,
    max(f.modified_at) AS last_modified
FROM offered f LEFT JOIN objects o USING (tag, file_id)
GROUP BY tag
"""

SUGGEST_TAGS = f"""
WITH {FILE_CTES}, rules AS (
    SELECT a.tag AS because_of, b.tag, count(*) / (SELECT count(*) FROM offered WHERE tag = a.tag) AS confidence
    FROM offered a JOIN offered b ON a.file_id = b.file_id AND a.tag <> b.tag
    GROUP BY a.tag, b.tag
    HAVING count(*) >= 3
)
SELECT file_id, rules.tag, because_of, confidence
FROM offered JOIN rules ON because_of = offered.tag
WHERE confidence >= 0.5 AND NOT list_contains(tags, rules.tag)
QUALIFY row_number() OVER (PARTITION BY file_id, rules.tag ORDER BY confidence DESC, because_of) = 1
"""
