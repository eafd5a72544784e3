"""Test source mixing against a reference budget allocation and the optimality conditions."""

import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from linkscout.llm import queries
from linkscout.llm.mixing import mix_sources, plan_mix
from tests.llm.made_up import documents, edge_case_texts, sample_rows, words
from tests.support import (
    make_df,
    in_order,
    collect_as_dict,
    collect_sorted_rows,
    sample_dir,
)

WEIGHTS_SCHEMA = "source string, weight int"


def allocate_budget(sizes: dict, weights: dict, budget: float, max_copies: int) -> dict:
    targets, remaining = {source: 0 for source in sizes}, budget * sum(sizes.values())
    uncapped = {source for source in sizes if weights.get(source)}
    while uncapped:
        total_weight = sum(weights[source] for source in uncapped)
        targets |= {
            source: remaining * weights[source] / total_weight for source in uncapped
        }
        capped = {
            source
            for source in uncapped
            if targets[source] > max_copies * sizes[source]
        }
        if not capped:
            break
        targets |= {source: max_copies * sizes[source] for source in capped}
        remaining, uncapped = (
            remaining - sum(targets[source] for source in capped),
            uncapped - capped,
        )
    return targets


@pytest.mark.side_by_side
@pytest.mark.parametrize(("budget", "max_copies"), [(0.3, 1), (1.6, 3)])
def test_sampling_rates_use_exponential_tilting_and_meet_targets(
    strained, budget, max_copies
):
    rng = random.Random(1)
    weights = {"hot": 3, "b": 4, "c": 1, None: 2, "tiny": 9, "absent": 1}
    sources = [
        *rng.choices(["hot", "hot", "b", "c", None, "unweighted"], k=3000),
        "tiny",
    ]
    rows = [
        (n, "", "", source, int(rng.lognormvariate(5, 1.2)))
        for n, source in enumerate(sources)
    ]
    weights_df = make_df(strained, weights.items(), WEIGHTS_SCHEMA)
    plan_df = plan_mix(
        documents(strained, rows), weights_df, budget, max_copies, size=col("n_chars")
    )
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in allocate_budget(sizes, weights, budget, max_copies).items():
        source_rows = rows_by_source[source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=2e-4
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if 1e-200 < row.rate < max_copies
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate)
            for row in source_rows
        )
        assert sum(row.copies * row.size for row in source_rows) == pytest.approx(
            target, rel=0.005
        )


def test_sample_mix_approximates_targets_without_python_udfs(spark, staged_plans):
    rows = sample_rows("documents", "doc_id", "source", "text")
    sizes = defaultdict(int)
    for _, source, text in rows:
        sizes[source] += len(words(text))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted(sizes))
    }
    targets = allocate_budget(sizes, weights, 1.5, 2)
    sampled_sizes = defaultdict(int)
    results_by_id = {
        row.doc_id: row
        for row in queries.source_mix(spark, sample_dir("sf0.01")).collect()
    }
    for doc_id, source, text in rows:
        row = results_by_id[doc_id]
        assert row[1:4] == (
            len(words(text)),
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[source] += row.taken
    assert sampled_sizes == pytest.approx(targets, rel=0.01)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(staged_plans)
    )


@pytest.mark.side_by_side
def test_edge_case_mix_is_independent_of_row_order_and_partitioning(spark):
    rows = [
        (*row, None, ["a", None][n % 2])
        for n, row in enumerate(edge_case_texts(long_words=300))
    ]
    weights_df = make_df(spark, [("a", 1), (None, 2)], WEIGHTS_SCHEMA)
    input_dfs = [documents(spark, rows), documents(spark, rows[::-1]).repartition(3)]
    first_df, second_df = (mix_sources(df, weights_df, budget=1.2) for df in input_dfs)
    assert first_df.columns == input_dfs[0].columns
    mixed_rows = collect_sorted_rows(first_df, "doc_id", "text", "lang", "source")
    assert mixed_rows == collect_sorted_rows(
        second_df, "doc_id", "text", "lang", "source"
    )
    assert mixed_rows and all(
        words(row[1]) and mixed_rows.count(row) <= 2 * rows.count(row)
        for row in mixed_rows
    )


@pytest.mark.side_by_side
def test_excess_budget_upsamples_nonempty_documents_to_max_copies(spark):
    rows = edge_case_texts()
    mixed_df = mix_sources(
        documents(spark, rows), make_df(spark, [(None, 1)], WEIGHTS_SCHEMA), budget=5.0
    )
    assert collect_sorted_rows(mixed_df, "doc_id", "text") == in_order(
        [row for row in rows if words(row[1])] * 2
    )


@pytest.mark.side_by_side
def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "\uff5e", "\U0001f912", None]
    docs_df = documents(spark, [(1, "", "", source) for source in sources[::-1] * 2])
    assert collect_as_dict(queries.assign_round_robin_weights(docs_df)) == dict(
        zip(sources, [5, 2, 1, 5, 2])
    )


@pytest.mark.side_by_side
def test_empty_input_returns_empty_mix(spark):
    docs_df = documents(spark, [])
    assert plan_mix(docs_df, queries.assign_round_robin_weights(docs_df)).isEmpty()
