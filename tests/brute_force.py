"""Pure Python reference implementations of the graph algorithms, favoring clarity over speed."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from collections.abc import Iterable

import pandas as pd


def pair(first, second) -> tuple:
    endpoints = sorted(node for node in (first, second) if node is not None)
    return (endpoints[0], endpoints[-1]) if endpoints else (None, None)


def edge_weights(edges: Iterable[tuple]) -> Counter:
    return Counter(pair(*edge) for edge in edges)


def walk_weights(edges: Iterable[tuple]) -> Counter:
    edge_counts = Counter(edges)
    out_edges = defaultdict(list)
    walks = Counter()
    for (src, dst), n in edge_counts.items():
        if src is not None:
            out_edges[src].append((dst, n))
    for (src, middle), n in edge_counts.items():
        for dst, m in out_edges[middle]:
            walks[pair(src, dst)] += n * m
    return walks


def novel(edges: list[tuple], known_cap=10_000, candidate_cap=10_000) -> dict:
    known_pairs = {key for key, n in edge_weights(edges).items() if n < known_cap} - {
        (None, None)
    }
    walks = walk_weights(edges).items()
    return {key: n for key, n in walks if n < candidate_cap and key not in known_pairs}


def targets(edges: Iterable[tuple]) -> dict:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency.setdefault(dst, set())
    return dict(adjacency)


def neighbors(edges: Iterable[tuple], loops: bool = False) -> dict:
    valid_edges = [
        edge for edge in edges if None not in edge and (loops or edge[0] != edge[1])
    ]
    return targets(valid_edges + [edge[::-1] for edge in valid_edges])


def jaccard(first: set, second: set) -> float:
    intersection_size = len(first & second)
    return intersection_size / (len(first) + len(second) - intersection_size)


def distances(graph: dict, start, limit=float("inf")) -> dict:
    depths, frontier, depth = {start: 0}, {start}, 0
    while frontier and depth < limit:
        depth += 1
        frontier = (
            set().union(*(graph.get(node, ()) for node in frontier)) - depths.keys()
        )
        depths.update(dict.fromkeys(frontier, depth))
    return depths


def circles(edges: list[tuple], start) -> list[tuple]:
    depths = distances(targets(edges), start)
    predecessors = targets(edge[::-1] for edge in edges)
    return sorted(
        (
            node,
            depth,
            min(
                parent
                for parent in predecessors[node]
                if depths.get(parent) == depth - 1
            ),
        )
        for node, depth in depths.items()
        if depth
    )


def components(edges: list[tuple]) -> list[tuple]:
    graph, rows = neighbors(edges, loops=True), {}
    for start in sorted(graph):
        if start not in rows:
            members = distances(graph, start)
            rows.update({node: (node, start, len(members)) for node in members})
    return sorted(rows.values())


def cores(edges: list[tuple]) -> list[tuple]:
    graph = neighbors(edges)
    remaining, k, rows = set(graph), 0, []
    while remaining:
        peeled = {node for node in remaining if len(graph[node] & remaining) <= k}
        rows += [(node, len(graph[node]), k) for node in peeled]
        remaining -= peeled
        k += not peeled
    return sorted(rows)


def comorbidity_stats(novel_pairs: dict, patients_by_code: dict) -> list[tuple]:
    rows = []
    p_values = []
    num_patients = len(set().union(*patients_by_code.values()))
    for (a, b), weight in novel_pairs.items():
        if a != b and a in patients_by_code and b in patients_by_code:
            sizes = (len(patients_by_code[a]), len(patients_by_code[b]))
            observed = len(patients_by_code[a] & patients_by_code[b])
            expected = math.prod(sizes) / num_patients
            rows.append((a, b, weight, *sizes, observed, observed / expected))
            tail = range(observed, observed + 300)
            log_probs = [
                n * math.log(expected) - expected - math.lgamma(n + 1) for n in tail
            ]
            p_values.append(sum(map(math.exp, log_probs)))
    significant = [
        p for rank, p in enumerate(sorted(p_values), 1) if p <= 0.05 * rank / len(rows)
    ]
    return [
        (*row, p_value <= max(significant, default=-1))
        for row, p_value in zip(rows, p_values)
    ]


def area_under_curve(scores: Iterable[float], labels: Iterable[bool]) -> float:
    ranks = pd.Series(list(scores)).rank()
    is_positive = pd.Series(list(labels), dtype=bool)
    num_pos = is_positive.sum()
    num_neg = (~is_positive).sum()
    return (ranks[is_positive].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


def random_edges(
    seed: int, nodes: int = 30, size: int = 120, hubs: int = 1
) -> list[tuple]:
    """Generate a multigraph with self-loops, edge-case IDs, and hubs on about a third of edges."""
    rng = random.Random(seed)
    ids = [*map(str, range(nodes)), "", "007", "é", "\uff5e", "\U0001f912"]
    edges = []
    for _ in range(size):
        endpoints = [
            rng.choice(ids[:hubs] if rng.random() < 1 / 3 else ids),
            rng.choice(ids),
        ]
        rng.shuffle(endpoints)
        edges += [tuple(endpoints)] * rng.choice([1, 1, 1, 2, 3])
    return edges
