"""DuckDB reference queries for the graph plans with a fixed number of iterations."""

from linkscout.plans.inputs_sql import DISCOVERY, EDGES, NEIGHBORS


def _chain_ctes(name: str, iterations: int, step_sql: str) -> str:
    """Build CTEs ``<name>_1`` to ``<name>_<iterations>``.

    Each CTE reads its predecessor as ``previous``.
    """
    return ",".join(
        f"\n{name}_{n} AS MATERIALIZED (WITH previous AS (FROM {name}_{n - 1}) {step_sql})"
        for n in range(1, iterations + 1)
    )


_CHAIN_STEP = """
    SELECT dst AS code, max(least(strength, n)) AS strength, hops + 1 AS hops
    FROM previous JOIN arcs ON src = code GROUP BY dst, previous.hops"""

STRONGEST_CHAINS = f"""WITH {DISCOVERY},
chains_0 AS (SELECT '12' AS code, NULL::BIGINT AS strength, 0 AS hops),
{_chain_ctes("chains", 6, _CHAIN_STEP)}
SELECT code, max(strength) AS strength, first(hops ORDER BY strength DESC, hops) AS hops
FROM ({" UNION ALL ".join(f"FROM chains_{n}" for n in range(1, 7))})
WHERE code <> '12' GROUP BY code"""

_WALK_STEP = """
    SELECT neighbor AS code, sum(walks)::BIGINT AS walks
    FROM previous JOIN neighbors ON node = code GROUP BY neighbor"""

KATZ_LINK_SCORES = f"""WITH {EDGES}, {NEIGHBORS},
ends_0 AS (SELECT '12' AS code, 1 AS walks), {_chain_ctes("ends", 4, _WALK_STEP)}
SELECT code, coalesce(ends_2.walks, 0) AS walks_2, coalesce(ends_3.walks, 0) AS walks_3,
    coalesce(ends_4.walks, 0) AS walks_4, 1e-2 * walks_2 + 1e-3 * walks_3 + 1e-4 * walks_4 AS score
FROM ends_2 FULL JOIN ends_3 USING (code) FULL JOIN ends_4 USING (code)
WHERE code <> '12' AND code NOT IN (SELECT code FROM ends_1)"""

_RESTART_WALK_STEP = """
    SELECT entity, code, sum(score) AS score FROM (
        SELECT entity, neighbor AS code, 0.85 * score * share AS score
        FROM previous JOIN moves ON node = code
        UNION ALL SELECT entity, code, 0.15 FROM scores_0)
    GROUP BY ALL"""

RESTART_WALK_RANKING = f"""WITH {EDGES},
moves AS MATERIALIZED (
    SELECT node, neighbor, count(*) / sum(count(*)) OVER (PARTITION BY node) AS share
    FROM (SELECT src AS node, dst AS neighbor FROM edges UNION ALL SELECT dst, src FROM edges)
    WHERE node <> neighbor GROUP BY node, neighbor),
scores_0 AS MATERIALIZED (
    SELECT DISTINCT node AS entity, node AS code, 1e0 AS score FROM moves
    WHERE node IN ('12', '17', '9')),
{_chain_ctes("scores", 10, _RESTART_WALK_STEP)}
SELECT * FROM scores_10 ANTI JOIN moves ON node = entity AND neighbor = code WHERE code <> entity"""

_PAGERANK_STEP = """
    SELECT code, 0.85 * coalesce(received, 0) + even * (0.15 + 0.85 * (
        SELECT coalesce(sum(score), 0) FROM previous ANTI JOIN moves ON src = code)) AS score
    FROM nodes LEFT JOIN (
        SELECT dst AS code, sum(score * share) AS received
        FROM previous JOIN moves ON src = code GROUP BY dst) USING (code)"""

NODE_PAGERANK = f"""WITH {DISCOVERY},
nodes AS MATERIALIZED (
    SELECT code, 1 / count(*) OVER () AS even
    FROM (SELECT src AS code FROM arcs UNION SELECT dst FROM arcs)),
moves AS MATERIALIZED (SELECT src, dst, n / sum(n) OVER (PARTITION BY src) AS share FROM arcs),
scores_0 AS (SELECT code, even AS score FROM nodes), {_chain_ctes("scores", 20, _PAGERANK_STEP)}
SELECT * FROM scores_20"""

TRIANGLE_CLOSURE_RATES = f"""WITH {EDGES}, {NEIGHBORS},
upward AS MATERIALIZED (FROM neighbors WHERE node < neighbor),
corners AS (
    SELECT unnest([x.node, y.node, y.neighbor]) AS node
    FROM upward x JOIN upward y ON x.neighbor = y.node
    SEMI JOIN upward z ON z.node = x.node AND z.neighbor = y.neighbor)
SELECT node AS code, degree, count(corners.node) AS triangles,
    2 * triangles / nullif(degree * (degree - 1), 0) AS closure_rate
FROM (SELECT node, count(*) AS degree FROM neighbors GROUP BY node) LEFT JOIN corners USING (node)
GROUP BY code, degree"""
