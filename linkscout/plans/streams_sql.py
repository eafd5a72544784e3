"""DuckDB reference queries for the streaming plans' output after all input is processed."""

from linkscout.plans.inputs_sql import CONFIRMED, DIAGNOSES, DISCOVERY, EDGES, RULED_OUT
from linkscout.plans.search_sql import FINDINGS, POSTS, answers_sql, name_match_ctes

_MICROS_PER_HOUR = 3_600_000_000

_ON_TIME_DIAGNOSES = f"""{DIAGNOSES},
timely AS (
    SELECT *, epoch_us(observed_at) AS instant FROM complete_diagnoses
    WHERE epoch_us(received_at) - epoch_us(observed_at) <= {168 * _MICROS_PER_HOUR})"""

STREAM_KNOWN_RELATIONS = f"""WITH {EDGES}
SELECT least(src, dst) AS a_node, greatest(src, dst) AS b_node, count(*) AS _weight,
    min(batch_no) AS first_batch, max(batch_no) AS last_batch
FROM edges GROUP BY ALL HAVING _weight < 10000"""

STREAM_NOVEL_PAIRS = f"WITH {DISCOVERY} SELECT * FROM novel"

STREAM_CONFIRMED_PREDICTIONS = f"""WITH {EDGES},
arcs AS (SELECT batch_no, src, dst, count(*) AS n FROM edges GROUP BY ALL),
links AS (SELECT DISTINCT src, dst FROM edges),
confirmed AS (
    SELECT least(src, dst) AS a_node, greatest(src, dst) AS b_node, min(batch_no) AS confirmed_batch
    FROM edges WHERE src <> dst GROUP BY ALL),
routes AS MATERIALIZED (
    SELECT confirmed.*, x.src, x.dst AS middle, y.dst FROM links x JOIN links y ON x.dst = y.src
    JOIN confirmed ON a_node = least(x.src, y.dst) AND b_node = greatest(x.src, y.dst))
SELECT a_node, b_node, confirmed_batch, sum(x.n * y.n)::BIGINT AS prior_weight
FROM routes r
JOIN arcs x ON x.src = r.src AND x.dst = middle AND x.batch_no < confirmed_batch
JOIN arcs y ON y.src = middle AND y.dst = r.dst AND y.batch_no < confirmed_batch
GROUP BY ALL HAVING prior_weight < 10000"""

STREAM_VALIDATED_RELATIONS = f"""WITH {DIAGNOSES}
SELECT a_node, b_node, count(*) AS _weight, {CONFIRMED} AS positives, {RULED_OUT} AS negatives,
    positives > negatives AS accepted, max(observed_at) AS last_observed_at
FROM diagnoses_once GROUP BY a_node, b_node HAVING _weight < 10000"""

STREAM_PAIR_WINDOWS = f"""WITH {_ON_TIME_DIAGNOSES}
SELECT date_trunc('week', make_timestamp(instant))::DATE AS week_start, a_node, b_node,
    count(*) AS _weight, sum(cost)::DECIMAL(20, 2) AS _sum_cost
FROM timely GROUP BY ALL"""

STREAM_PATIENT_WALKS = f"""WITH {_ON_TIME_DIAGNOSES}
SELECT x.obs_id AS first_obs_id, y.obs_id AS second_obs_id, x.patient_id,
    x.first_code AS from_code, x.second_code AS middle_code, y.second_code AS to_code
FROM timely x JOIN timely y ON x.patient_id = y.patient_id AND x.second_code = y.first_code
WHERE y.instant - x.instant BETWEEN 1 AND {720 * _MICROS_PER_HOUR}"""

STREAM_SEARCH_SESSIONS = f"""
WITH searches AS (
    SELECT request_id, lower(trim(recipient, ' ')) AS person, received_at, lower(content) AS text
    FROM search_requests WHERE person <> ''),
paused AS (
    SELECT *, epoch_us(received_at) - epoch_us(lag(received_at) OVER in_order) AS pause
    FROM searches WINDOW in_order AS (PARTITION BY person ORDER BY received_at, request_id)),
numbered AS (
    SELECT *, count(*) FILTER (pause > {_MICROS_PER_HOUR // 2}) OVER in_order AS session_no
    FROM paused WINDOW in_order AS (PARTITION BY person ORDER BY received_at, request_id))
SELECT person AS recipient, min(received_at) AS started_at, max(received_at) AS ended_at,
    count(*) AS requests, count(DISTINCT text) AS texts
FROM numbered GROUP BY person, session_no"""

STREAM_TRENDING_ENTITIES = f"""WITH {name_match_ctes("search_requests")},
demand AS (
    SELECT make_timestamp(epoch_us(received_at))::DATE AS search_day, code, count(*) AS requests
    FROM search_requests JOIN matches ON text = lower(content) GROUP BY ALL)
SELECT search_day,
    (row_number() OVER (PARTITION BY search_day ORDER BY requests DESC, code))::INTEGER AS rank,
    code, requests
FROM demand QUALIFY rank <= 10"""

REQUEST_SERVICE_STREAM = f"""WITH {POSTS}, {FINDINGS}, {name_match_ctes("valid_posts")}
{answers_sql("valid_posts", "post_id, recipient")}
UNION ALL
SELECT post_id, NULL, NULL, 'bad_request', NULL FROM delivered ANTI JOIN valid_posts USING (post_id)
"""
