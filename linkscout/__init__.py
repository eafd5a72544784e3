"""Link discovery on Spark: find plausibly related pairs that have no known relation."""

from linkscout.operators.discovery import (
    Caps,
    candidate_relations,
    discover,
    discover_for,
    known_relations,
    novel_relations,
)
from linkscout.operators.edges import adjacency_of, count_edges, line_edges, table_edges
from linkscout.operators.evidence import (
    CountingValidator,
    HookBundle,
    Hooks,
    load_hooks,
    python_validator,
    python_witness,
    validate,
)
from linkscout.operators.ranking import strongest
from linkscout.operators.relations import build_relations
from linkscout.operators.search import answer_requests, resolve_entities
from linkscout.operators.similarity import rank_by_jaccard
from linkscout.operators.top_discoveries import strongest_discoveries, strongest_links
from linkscout.session import build_session, local_session
from linkscout.sources.edge_list import EdgeList
from linkscout.sources.store import TableStore

__all__ = [
    "Caps",
    "CountingValidator",
    "EdgeList",
    "HookBundle",
    "Hooks",
    "TableStore",
    "adjacency_of",
    "answer_requests",
    "build_relations",
    "build_session",
    "candidate_relations",
    "count_edges",
    "discover",
    "discover_for",
    "known_relations",
    "line_edges",
    "load_hooks",
    "local_session",
    "novel_relations",
    "python_validator",
    "python_witness",
    "rank_by_jaccard",
    "resolve_entities",
    "strongest",
    "strongest_discoveries",
    "strongest_links",
    "table_edges",
    "validate",
]
