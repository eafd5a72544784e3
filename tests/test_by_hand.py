"""Check audit, discovery and graph plans on edge cases against Python reference implementations."""

import math
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import combinations

import pytest

from linkscout.plans.catalog import all_plans
from tests import brute_force
from tests.brute_force import edge_weights, jaccard, neighbors, pair, walk_weights
from tests.odd_tables import make_edge_case_rows, write_tables
from tests.support import in_order, collect_sorted_rows

CAP = 10_000
TABLES = make_edge_case_rows()
LINES = [
    (batch, site, line.split(" ")) for _, batch, site, line in TABLES["edge_lines"]
]
EDGE_RECORDS = [
    (batch, site, tuple(tokens[:2])) for batch, site, tokens in LINES if len(tokens) > 1
]
EDGES = [edge for _, _, edge in EDGE_RECORDS]
FRIENDS = neighbors(row[:2] for row in TABLES["friendships"])
DIAGNOSES = [row for row in set(TABLES["co_diagnoses"]) if None not in row[1:3]]

EXPECTED = {}


def meaning(rows):
    """Register a function that produces the expected rows for the plan of the same name."""
    EXPECTED[rows.__name__] = rows
    return rows


@meaning
def weight_cap_audit():
    walk_counts = walk_weights(EDGES)
    for side, weights in (("known", edge_weights(EDGES)), ("candidate", walk_counts)):
        for node_pair, n in weights.items():
            if n >= CAP:
                yield side, *node_pair, n, side == "known" and 0 < walk_counts[
                    node_pair
                ] < CAP


@meaning
def cap_sensitivity():
    edge_counts = edge_weights(EDGES)
    walk_counts = walk_weights(EDGES)
    for cap in (2, 10, 100, 1000, CAP, 0):
        limit = cap or math.inf
        known, candidates = (
            {node_pair for node_pair in counts if counts[node_pair] < limit}
            for counts in (edge_counts, walk_counts)
        )
        novel = candidates - known
        yield cap, len(known), len(candidates), len(novel), len(
            novel & edge_counts.keys()
        )


@meaning
def discovery_backtest():
    train_edges = [edge for batch, _, edge in EDGE_RECORDS if batch <= 18]
    future_pairs = {
        (a, b)
        for a, b in edge_weights(EDGES).keys() - edge_weights(train_edges)
        if a != b
    }
    ranked = sorted(
        (-n, node_pair)
        for node_pair, n in brute_force.novel(train_edges).items()
        if len({*node_pair}) > 1
    )
    for k in (10, 100, 1000, 5000, 0):
        predicted = {node_pair for _, node_pair in ranked[: k or None]}
        hits = len(predicted & future_pairs)
        yield k, len(predicted), hits, hits / len(predicted), hits / len(future_pairs)


@meaning
def edge_feed_quality():
    known_codes = {code for code, _ in TABLES["disease_labels"]}
    lines_by_delivery = defaultdict(list)
    for batch, site, tokens in LINES:
        lines_by_delivery[batch, site].append(tokens)
    for delivery_key, lines in lines_by_delivery.items():
        edges = [tokens for tokens in lines if len(tokens) > 1]
        quality_flags = [
            ("" in (a, b), extra_tokens != [], a == b, not {a, b} <= known_codes)
            for a, b, *extra_tokens in edges
        ]
        yield *delivery_key, len(lines), len(lines) - len(edges), *map(
            sum, zip(*quality_flags)
        )


@meaning
def node_degree_profile():
    total_walks = sum(walk_weights(EDGES).values())
    for code in brute_force.targets(EDGES):
        sources = [a for a, b in EDGES if b == code]
        targets = [b for a, b in EDGES if a == code]
        walk_count = len(sources) * len(targets)
        yield code, len(sources), len(targets), len({*sources}), len(
            {*targets}
        ), walk_count, walk_count / total_walks


@meaning
def dictionary_coverage_audit():
    incident_counts = Counter(code for edge in EDGES for code in {*edge})
    named_codes = {code for _, code in TABLES["disease_names"]} - {None}
    labels = dict(TABLES["disease_labels"])
    descriptions = dict(TABLES["disease_descriptions"])
    for code in {*incident_counts, *named_codes, *labels, *descriptions}:
        has_description = any(line is not None for line in descriptions.get(code) or [])
        row = (
            incident_counts[code],
            code in named_codes,
            labels.get(code) is not None,
            has_description,
        )
        if not all(row):
            yield code, *row


@meaning
def evidence_conflicts():
    clinical_net = Counter()
    paper_net = Counter()
    curated_net = Counter()
    for row in DIAGNOSES:
        clinical_net[pair(*row[1:3])] += {"confirmed": 1, "ruled_out": -1}.get(
            row[5], 0
        )
    mentions = [row for row in TABLES["paper_mentions"] if None not in row[2:4]]
    for node_pair, paper, stance in {
        (pair(*row[2:4]), row[1], row[4]) for row in mentions
    }:
        paper_net[node_pair] += (paper is not None) * {
            "supports": 1,
            "refutes": -1,
        }.get(stance, 0)
    for a, b, *fields in TABLES["curated_relations"]:
        positive_count, negative_count = (
            sum(witness is not None for witness in witnesses or [])
            for witnesses in fields[:2]
        )
        curated_net[a, b] = positive_count - negative_count
    for node_pair in {*clinical_net, *paper_net, *curated_net}:
        net_scores = [
            scores[node_pair] for scores in (clinical_net, paper_net, curated_net)
        ]
        if min(net_scores) < 0 < max(net_scores):
            yield *node_pair, clinical_net.get(node_pair), paper_net.get(
                node_pair
            ), curated_net.get(node_pair)


@meaning
def patient_trajectory_discovery():
    known_pairs = {pair(*row[1:3]) for row in DIAGNOSES}
    trajectories_by_pair = defaultdict(list)
    transitions = [
        (*row[1:4], row[9]) for row in DIAGNOSES if None not in (row[3], row[9])
    ]
    for start, middle, patient, start_time in transitions:
        for *next_hop, end_time in transitions:
            end = next_hop[1]
            days = (end_time - start_time) / timedelta(days=1)
            if next_hop == [middle, end, patient] and 0 < days <= 90:
                trajectories_by_pair[start, end].append((patient, days))
    for (start, end), trajectories in trajectories_by_pair.items():
        if start != end and pair(start, end) not in known_pairs:
            patients, days = zip(*trajectories)
            yield start, end, len(trajectories), len({*patients}), sum(days) / len(
                trajectories
            )


@meaning
def per_site_discovery():
    edges_per_site = [
        [edge for _, edge_site, edge in EDGE_RECORDS if edge_site == site]
        for site in {row[1] for row in EDGE_RECORDS}
    ]
    novel = [*map(brute_force.novel, edges_per_site)]
    known = [*map(edge_weights, edges_per_site)]
    for node_pair in set().union(*novel):
        weights = [
            site_novel[node_pair] for site_novel in novel if node_pair in site_novel
        ]
        if len(weights) > 1:
            yield *node_pair, len(weights), sum(weights), sum(
                0 < site_known[node_pair] < CAP for site_known in known
            )


@meaning
def validated_walk_discovery():
    findings = defaultdict(Counter)
    for row in DIAGNOSES:
        findings[pair(*row[1:3])][row[5]] += 1
    valid_pairs = {
        node_pair
        for node_pair, counts in findings.items()
        if counts["confirmed"] > counts["ruled_out"]
    }
    edges = [row[1:3] for row in DIAGNOSES if pair(*row[1:3]) in valid_pairs]
    return [
        (*node_pair, n, node_pair in findings)
        for node_pair, n in brute_force.novel(edges).items()
    ]


@meaning
def novel_pair_explanations():
    edge_counts = Counter(EDGES)
    codes = sorted(brute_force.targets(EDGES))
    for node_pair, n in brute_force.novel(EDGES).items():
        walks_via = {
            x: sum(
                edge_counts[a, x] * edge_counts[x, b]
                for a, b in {node_pair, node_pair[::-1]}
            )
            for x in codes
        }
        top_intermediate = max(codes, key=walks_via.get)
        yield *node_pair, n, sum(
            map(bool, walks_via.values())
        ), top_intermediate, walks_via[top_intermediate]


@meaning
def novel_pair_comorbidity():
    patients_by_code = defaultdict(set)
    for _, *codes, patient in (
        row[:4] for row in TABLES["co_diagnoses"] if row[3] is not None
    ):
        for code in {*codes} - {None}:
            patients_by_code[code].add(patient)
    return brute_force.comorbidity_stats(brute_force.novel(EDGES), patients_by_code)


@meaning
def iterated_discovery():
    friends = {user: set(friend_ids) for user, friend_ids in FRIENDS.items()}
    for iteration in range(1, 6):
        candidates = [
            (a, b, iteration, len(friends[a] & friends[b]))
            for a, b in combinations(sorted(friends), 2)
            if b not in friends[a] and jaccard(friends[a], friends[b]) >= 0.5
        ]
        for a, b, *rest in (row for row in candidates if row[3] >= 3):
            friends[a].add(b)
            friends[b].add(a)
            yield a, b, *rest


@meaning
def link_prediction_scores():
    for a, b in combinations(sorted(FRIENDS), 2):
        degrees = [len(FRIENDS[friend]) for friend in FRIENDS[a] & FRIENDS[b]]
        if degrees and b not in FRIENDS[a]:
            weighted_scores = sum(1 / math.log(n) for n in degrees), sum(
                1 / n for n in degrees
            )
            preferential_attachment = len(FRIENDS[a]) * len(FRIENDS[b])
            yield a, b, len(degrees), jaccard(
                FRIENDS[a], FRIENDS[b]
            ), *weighted_scores, preferential_attachment


@meaning
def katz_link_scores():
    graph = neighbors(EDGES)
    walk_counts = [Counter({"12": 1})]
    for _ in range(4):
        walk_counts.append(
            {
                code: sum(walk_counts[-1][node] for node in adjacent)
                for code, adjacent in graph.items()
            }
        )
    for code in graph.keys() - graph["12"] - {"12"}:
        two_hop, three_hop, four_hop = (counts[code] for counts in walk_counts[2:])
        if two_hop or three_hop or four_hop:
            yield code, two_hop, three_hop, four_hop, 0.01 * two_hop + 0.001 * three_hop + 0.0001 * four_hop


@meaning
def restart_walk_ranking():
    edge_counts = Counter(
        directed_edge
        for edge in EDGES
        if edge[0] != edge[1]
        for directed_edge in (edge, edge[::-1])
    )
    degrees = Counter(src for src, _ in edge_counts.elements())
    for entity in ("12", "17", "9"):
        scores = Counter({entity: 1})
        for _ in range(10):
            scores, previous_scores = Counter({entity: 0.15}), scores
            for (src, dst), n in edge_counts.items():
                scores[dst] += 0.85 * previous_scores[src] * n / degrees[src]
        for code, score in scores.items():
            if score and code != entity and (entity, code) not in edge_counts:
                yield entity, code, score


@meaning
def friend_communities():
    labels = {user: user for user in FRIENDS}
    for _ in range(10):
        votes = {
            user: sorted(labels[node] for node in {user, *friend_ids})
            for user, friend_ids in FRIENDS.items()
        }
        labels = {
            user: max(user_votes, key=user_votes.count)
            for user, user_votes in votes.items()
        }
    for user in labels:
        members = [other for other in labels if labels[other] == labels[user]]
        yield user, min(members), len(members)


@meaning
def triangle_closure_rates():
    graph = neighbors(EDGES)
    for code, adjacent in graph.items():
        closed_flags = [b in graph[a] for a, b in combinations(adjacent, 2)]
        yield code, len(adjacent), sum(closed_flags), (
            sum(closed_flags) / len(closed_flags) if closed_flags else None
        )


@meaning
def neighbor_pages():
    edges = [
        (str(a), str(b)) for a, b, _ in TABLES["friendships"] if None not in (a, b)
    ]
    for user, friend_ids in neighbors(edges, loops=True).items():
        for page, offset in enumerate(range(0, len(friend_ids), 50), 1):
            yield user, page, sorted(friend_ids)[offset : offset + 50]


@meaning
def entity_circles():
    return brute_force.circles(EDGES, "12")


@meaning
def connected_components():
    return brute_force.components(EDGES)


@meaning
def core_numbers():
    return brute_force.cores([row[:2] for row in TABLES["friendships"]])


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected plans concurrently, since each mostly waits on small Spark jobs."""
    data_dir = write_tables(TABLES, str(tmp_path_factory.mktemp("odd")))
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(
            lambda plan: collect_sorted_rows(plan(spark, data_dir)), all_plans()[name]
        )
        for name in (item.callspec.params["name"] for item in module_items)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_plan_matches_reference_implementation(results, name):
    expected = in_order(EXPECTED[name]())
    assert expected
    assert results[name].result() == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in expected
    ]
