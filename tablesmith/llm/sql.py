"""What deduplication, secret scans and search return, in DuckDB SQL over the corpus tables. Tests compare the two."""

# Each of ``nodes`` with its number of ``links`` and the lowest id that they lead to.
_COMPONENTS_CTE = """
reached(id, other) AS (
    SELECT id, id FROM nodes UNION SELECT id, b FROM reached JOIN links ON other = a
), classes AS (
    SELECT id, (SELECT count(*) FROM links WHERE a = id) AS n_links, min(other) AS component_id FROM reached GROUP BY id
)"""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ASCII_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE nodes AS (
    SELECT vec_id AS id, label, list_transform(embedding, lambda x: coalesce(x::DOUBLE, 'nan'::DOUBLE)) AS vector
    FROM embeddings
), comparable AS (
    SELECT * FROM nodes WHERE list_inner_product(vector, vector) BETWEEN 1e-300 AND 1e300
), links AS (
    SELECT x.id AS a, y.id AS b
    FROM comparable x JOIN comparable y ON x.label = y.label AND len(x.vector) = len(y.vector) AND x.id <> y.id
    WHERE list_cosine_similarity(x.vector, y.vector) >= 0.93
), {_COMPONENTS_CTE}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM classes
"""

JACCARD_LINK_COUNTS = f"""
WITH RECURSIVE nodes AS (
    SELECT doc_id AS id, list_distinct(list_transform(
        range(1, greatest(len(words) - 4, least(len(words), 1)) + 1), lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_ASCII_LOWER}, {_WORD_PATTERN}) AS words FROM documents)
), postings AS (
    SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes
), links AS (
    SELECT x.id AS a, y.id AS b
    FROM postings x JOIN postings y ON x.shingle = y.shingle AND x.id <> y.id
    GROUP BY x.id, y.id, x.size, y.size
    HAVING 100 * count(*) >= 80 * (x.size + y.size - count(*))
), {_COMPONENTS_CTE}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, n_links, id = component_id AS kept
FROM nodes JOIN classes USING (id)
"""

JACCARD_DUPLICATES = (
    f"SELECT doc_id, n_shingles, component_id, kept FROM ({JACCARD_LINK_COUNTS})"
)

SUBSTRING_DEDUP = f"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, {_WORD_PATTERN}) AS words FROM documents
), windows AS (
    SELECT doc_id, place, words[place] AS word, place + 49 <= len(words) AS is_whole,
        array_to_string(words[place:place + 49], ' ') AS passage
    FROM (SELECT *, generate_subscripts(words, 1) AS place FROM split)
), judged AS (
    SELECT doc_id, place, word, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM (SELECT *, is_whole AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats FROM windows)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

_SECRET_KEYWORD_PATTERN = "".join(
    f"[{c}{c.upper()}]" if c.isalpha() else c
    for c in "password|passwd|secret|token|api_?key"
)

# A match ends where the matches so far and the stretches before them do, laid end to end.
SECRET_SCAN = rf"""
WITH rules(number, kind, pattern, min_length, min_entropy) AS (VALUES
    (1, 'assign', '(?:{_SECRET_KEYWORD_PATTERN})["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 12, 0),
    (2, 'access', '(AKIA[A-Z0-9]+)', 18, 0),
    (3, 'hex', '([0-9a-f]+)', 16, 0),
    (4, 'private_key', '(-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(?:-----END [A-Z ]+-----)?)', 1, 0),
    (5, 'jwt', '(eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+)', 30, 0),
    (6, 'github', '((?:gh[oprsu]|github_pat)_\w+)', 40, 0),
    (7, 'slack', '(xox[abprs]-[A-Za-z0-9-]+)', 24, 0),
    (8, 'stripe', '([rs]k_live_[A-Za-z0-9]+)', 32, 0),
    (9, 'google', '(AIza[\w-]+)', 39, 0),
    (10, 'bearer', 'Bearer +([\w.~+/-]+=*)', 20, 3.5),
    (11, 'url_password', '://[^\x20\x09-\x0D/:@]+:([^\x20\x09-\x0D/@]+@)', 4, 0)
), matches AS (
    SELECT doc_id, number, kind, min_length, min_entropy, generate_subscripts(found, 1) AS place,
        unnest(found) AS whole, unnest(regexp_extract_all(text, pattern, 1)) AS secret,
        unnest(regexp_split_to_array(text, pattern)[:len(found)]) AS before
    FROM (SELECT *, regexp_extract_all(text, pattern) AS found FROM documents, rules)
    WHERE found <> []
), spans AS (
    SELECT doc_id, number, sum(length(before || whole)) OVER (PARTITION BY doc_id, kind ORDER BY place) AS stop,
        stop - length(whole) AS start, concat_ws(':', kind, start, stop) AS span
    FROM matches
    QUALIFY CASE WHEN length(secret) >= min_length THEN list_entropy(split(secret, '')) >= min_entropy END
)
SELECT doc_id, count(*) FILTER (number = 1) AS n_assign, count(*) FILTER (number = 2) AS n_access,
    count(*) FILTER (number = 3) AS n_hex,
    sha256(coalesce(string_agg(span, ',' ORDER BY start, number) FILTER (number <= 3), '')) AS base_sha256,
    coalesce(string_agg(span, ',' ORDER BY start, number), '') AS spans
FROM documents LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
"""

_TERM_PATTERN = r"'[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'"

RANKED_SEARCH = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest(regexp_extract_all({_ASCII_LOWER}, {_TERM_PATTERN})) AS term FROM documents)
    GROUP BY ALL
), lengths AS (
    SELECT doc_id, 75 + 25 * sum(tf) * count(*) OVER () // sum(sum(tf)) OVER () AS damping FROM postings GROUP BY doc_id
), weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings
    GROUP BY term
), scores AS (
    SELECT item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 12 * damping)))::BIGINT AS score
    FROM (SELECT item_id, unnest(regexp_extract_all({_ASCII_LOWER}, {_TERM_PATTERN})) AS term FROM benchmark)
    JOIN weights USING (term) JOIN postings USING (term) JOIN lengths USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
"""
