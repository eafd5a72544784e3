"""DuckDB reference queries for the search plans."""

from linkscout.plans.inputs_sql import DISCOVERY, TOP_LINKS, discovery_ctes

NAMES = "names AS (SELECT lower(name) AS name, code FROM disease_names WHERE code IS NOT NULL)"

FINDINGS = f"""{TOP_LINKS},
findings AS (
    SELECT entity AS code,
        coalesce(string_agg(
            chr(10) || 'weight ' || _weight || chr(10) || array_to_string(lines, chr(10)), ''
            ORDER BY rank) FILTER (len(lines) > 0), '') AS paragraphs
    FROM top_links GROUP BY entity)"""


def json_member_ctes(table: str, key_col: str) -> str:
    """Build the ``objects`` (rows with a JSON object body) and ``members`` (last value per JSON key) CTEs."""
    return f"""
objects AS MATERIALIZED (
    FROM {table} WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END),
members AS (
    SELECT objects.* EXCLUDE (body), m.key, m.type, m.value
    FROM objects, json_each(objects.body) m
    QUALIFY row_number() OVER (PARTITION BY {key_col}, m.key ORDER BY m.id DESC) = 1)"""


def name_match_ctes(requests_table: str) -> str:
    """Build the ``names`` and ``matches`` CTEs, mapping each lowercased query to its first match in sort order."""
    return f"""{NAMES},
matches AS (
    SELECT text, min(name) AS name, first(code ORDER BY name, code) AS code,
        count(DISTINCT name) AS matches
    FROM (SELECT DISTINCT lower(content) AS text FROM {requests_table} WHERE content <> '')
    JOIN names ON contains(name, text) GROUP BY text)"""


def answers_sql(requests_table: str, columns: str) -> str:
    """Build a query for each request's ``columns`` and response; requires the ``matches`` and ``findings`` CTEs."""
    return f"""
SELECT {columns}, code,
    CASE WHEN code IS NULL THEN 'no_match' WHEN paragraphs IS NULL THEN 'no_results'
        ELSE 'ok' END AS status,
    name || paragraphs AS report
FROM {requests_table} LEFT JOIN matches ON text = lower(content) LEFT JOIN findings USING (code)"""


POSTS = f"""
delivered AS (SELECT *, count(*) AS deliveries FROM request_posts GROUP BY ALL),
{json_member_ctes("delivered", "post_id")},
valid_posts AS (
    SELECT post_id, max(value ->> '$') FILTER (key = 'to') AS recipient,
        max(value ->> '$') FILTER (key = 'content') AS content
    FROM members WHERE type = 'VARCHAR' AND key IN ('to', 'content')
    GROUP BY post_id HAVING count(*) = 2)"""

REQUEST_INTAKE = f"""WITH {POSTS}
SELECT post_id, received_at, recipient, content,
    CASE WHEN content IS NOT NULL THEN 'ok'
        WHEN post_id IN (SELECT post_id FROM objects) THEN 'bad_member'
        ELSE 'bad_json' END AS status,
    deliveries
FROM delivered LEFT JOIN valid_posts USING (post_id)"""

RESOLVE_ENTITY = f"""WITH {name_match_ctes("search_requests")}
SELECT request_id, name, code, coalesce(matches.matches, 0) AS matches
FROM search_requests LEFT JOIN matches ON text = lower(content)"""

DESCRIBE_RESULTS = f"""WITH {TOP_LINKS}
SELECT entity, rank, other, unnest(range(len(lines)))::INTEGER AS pos, unnest(lines) AS line
FROM top_links"""

SEARCH_REPORT = f"""WITH {FINDINGS}, {NAMES}
SELECT name, code, if(paragraphs IS NULL, 'no_results', 'ok') AS status,
    name || paragraphs AS report
FROM (SELECT name, min(code) AS code FROM names GROUP BY name) LEFT JOIN findings USING (code)"""

BATCH_SEARCH = f"""WITH {FINDINGS}, {name_match_ctes("search_requests")}
{answers_sql("search_requests", "request_id, recipient")}"""

CHANGED_ANSWER_ALERTS = f"""WITH {DISCOVERY}, {name_match_ctes("search_requests")},
earlier AS (FROM edges WHERE batch_no < (SELECT max(batch_no) FROM edge_lines)),
{discovery_ctes("earlier", "old_")},
states AS (SELECT *, true AS is_new FROM novel UNION ALL SELECT *, false FROM old_novel),
links AS (
    SELECT a_node AS code, b_node AS other, _weight, is_new FROM states
    UNION SELECT b_node, a_node, _weight, is_new FROM states),
best AS (
    SELECT *, row_number() OVER (PARTITION BY code, is_new ORDER BY _weight DESC, other) AS place
    FROM links QUALIFY place <= 4),
changed AS (FROM best QUALIFY count(*) OVER (PARTITION BY code, other) = 1),
interests AS (
    SELECT DISTINCT lower(trim(recipient, ' ')) AS person, code
    FROM search_requests JOIN matches ON text = lower(content))
SELECT person AS recipient, code, other,
    CASE WHEN is_new THEN 'entered' WHEN e._weight < 10000 THEN 'confirmed'
        ELSE 'dropped' END AS change,
    place::INTEGER AS rank, changed._weight
FROM interests JOIN changed USING (code)
LEFT JOIN edge_totals e ON a_node = least(code, other) AND b_node = greatest(code, other)
WHERE person <> ''
"""

SHADOWED_NAMES = f"""
WITH typed AS (SELECT name AS content, code AS own_code FROM disease_names WHERE code IS NOT NULL),
{name_match_ctes("typed")}
SELECT content AS name, own_code AS code, matches.name AS found_name, matches.code AS found_code
FROM typed JOIN matches ON text = lower(content) WHERE matches.code <> own_code"""

UNMATCHED_SEARCH_REPORT = f"""WITH {name_match_ctes("search_requests")},
missed AS (
    SELECT lower(content) AS search_text, count(*) AS requests, max(received_at) AS last_seen
    FROM search_requests ANTI JOIN matches ON text = lower(content)
    WHERE content <> '' GROUP BY ALL),
nearby AS (
    SELECT search_text AS text, name, unnest(range(length(search_text) + 1)) AS kept
    FROM missed JOIN names ON abs(length(name) - length(search_text)) <= 1
        AND (left(name, 1) = left(search_text, 1) OR right(name, 1) = right(search_text, 1)
            OR length(search_text) = 1)),
spellings AS (
    SELECT text, min(name) AS suggestion FROM nearby
    WHERE left(name, kept) = left(text, kept)
        AND (substr(name, kept + 2) IN (substr(text, kept + 1), substr(text, kept + 2))
            OR substr(name, kept + 1) = substr(text, kept + 2))
    GROUP BY text)
SELECT missed.*, suggestion FROM missed LEFT JOIN spellings ON text = search_text"""
