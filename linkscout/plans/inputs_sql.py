"""Common table expressions (CTEs) and SQL helpers shared by the reference queries."""


def discovery_ctes(edge_table: str, prefix: str = "") -> str:
    """Build the ``arcs``, ``routes``, ``edge_totals``, ``walk_totals`` and ``novel`` CTEs."""
    return f"""
{prefix}arcs AS (SELECT src, dst, count(*) AS n FROM {edge_table} GROUP BY ALL),
{prefix}routes AS (
    SELECT x.src, x.dst AS middle, y.dst, x.n * y.n AS walks
    FROM {prefix}arcs x JOIN {prefix}arcs y ON x.dst = y.src),
{prefix}edge_totals AS (
    SELECT least(src, dst) AS a_node, greatest(src, dst) AS b_node, sum(n)::BIGINT AS _weight
    FROM {prefix}arcs GROUP BY ALL),
{prefix}walk_totals AS (
    SELECT least(src, dst) AS a_node, greatest(src, dst) AS b_node, sum(walks)::BIGINT AS _weight
    FROM {prefix}routes GROUP BY ALL),
{prefix}novel AS (
    SELECT * FROM {prefix}walk_totals
    ANTI JOIN (FROM {prefix}edge_totals WHERE _weight < 10000) USING (a_node, b_node)
    WHERE _weight < 10000)"""


def sorted_list(expr: str, condition: str = "true") -> str:
    """Build SQL collecting non-null values from matching rows into a sorted list (never null)."""
    return f"coalesce(list_sort(list({expr}) FILTER ({condition} AND {expr} IS NOT NULL)), [])"


def items(list_expr: str) -> str:
    """Build SQL that removes nulls from a list, treating a null list as empty."""
    return f"list_filter(coalesce({list_expr}, []), lambda item: item IS NOT NULL)"


def set_similarity(left_expr: str, right_expr: str) -> str:
    """Build SQL for the Jaccard similarity of two lists treated as sets."""
    left, right = items(left_expr), items(right_expr)
    union_size = f"len(list_distinct({left} || {right}))"
    return f"len(list_intersect({left}, {right})) / nullif({union_size}, 0)"


EDGES = """
edges AS (
    SELECT *, string_split(line, ' ')[1] AS src, string_split(line, ' ')[2] AS dst
    FROM edge_lines WHERE contains(line, ' '))"""

DISCOVERY = f"{EDGES}, {discovery_ctes('edges')}"

NOVEL_LINKS = f"""{DISCOVERY},
novel_links AS (
    SELECT a_node AS entity, b_node AS other, * FROM novel
    UNION SELECT b_node, a_node, * FROM novel)"""

TOP_LINKS = f"""{NOVEL_LINKS},
ranked_links AS (
    SELECT *, row_number() OVER (PARTITION BY entity ORDER BY _weight DESC, a_node, b_node) AS rank
    FROM novel_links),
top_links AS (
    SELECT entity, rank::INTEGER AS rank, other, _weight, {items("lines")} AS lines
    FROM ranked_links LEFT JOIN disease_descriptions ON code = other WHERE rank <= 4)"""

NEIGHBORS = """
neighbors AS (
    SELECT src AS node, dst AS neighbor FROM edges WHERE src <> dst
    UNION SELECT dst, src FROM edges WHERE src <> dst)"""

FRIENDS = """
friends AS (
    SELECT user_id AS node, friend_id AS neighbor FROM friendships WHERE user_id <> friend_id
    UNION SELECT friend_id, user_id FROM friendships WHERE user_id <> friend_id)"""

DIAGNOSES = """
diagnoses AS (
    SELECT least(first_code, second_code) AS a_node, greatest(first_code, second_code) AS b_node, *
    FROM co_diagnoses),
diagnoses_once AS (SELECT DISTINCT * FROM diagnoses),
complete_diagnoses AS (
    FROM diagnoses_once WHERE first_code IS NOT NULL AND second_code IS NOT NULL)"""

MENTIONS = """
mentions AS (
    SELECT least(subject_code, object_code) AS a_node,
        greatest(subject_code, object_code) AS b_node, *
    FROM paper_mentions)"""

CONFIRMED = "count(*) FILTER (finding = 'confirmed')"
RULED_OUT = "count(*) FILTER (finding = 'ruled_out')"
