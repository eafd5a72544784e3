"""Plans for discovering novel links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from linkscout import rules
from linkscout.functions.pairs import PAIR_COLUMNS, WEIGHT, weight_desc_order, pair_of
from linkscout.jobs.discovery import (
    ObservationSpec,
    read_relations,
    write_novel_from_tables,
    write_novel_relations,
    write_relations,
)
from linkscout.operators import discovery
from linkscout.operators.comorbidity import compute_comorbidity, build_patient_histories
from linkscout.operators.edges import count_edges, table_edges
from linkscout.operators.evidence import (
    NEGATIVE_WITNESS_COL,
    POSITIVE_WITNESS_COL,
    HookBundle,
    Hooks,
    validate,
)
from linkscout.operators.literature import co_mentions
from linkscout.operators.ordering import top_k_ranked
from linkscout.operators.ranking import EXPORT_SIZE
from linkscout.operators.relations import build_relations
from linkscout.operators.sequences import (
    count_consecutive_edges,
    find_unrecorded_trajectories,
)
from linkscout.operators.top_discoveries import strongest_discoveries
from linkscout.operators.walks import two_step_paths
from linkscout.plans import inputs
from linkscout.plans.inputs import (
    DIAGNOSIS_ENDPOINT_COLS,
    FRIEND_ENDPOINT_COLS,
    MENTION_ENDPOINT_COLS,
)
from linkscout.scratch import materialize, new_scratch_path
from linkscout.sources.tables import read_table, table_path, write_table


def edge_line_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each well-formed edge line into its source and destination."""
    return inputs.edges(spark, data_dir).select("line_id", "src", "dst")


def two_hop_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every directed two-hop path with its walk count."""
    return two_step_paths(inputs.edge_counts(spark, data_dir))


def novelty_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anti-join the edge list's candidate pairs against the curated relations."""
    candidates = discovery.candidate_relations(inputs.edge_counts(spark, data_dir))
    return discovery.novel_relations(
        read_table(spark, data_dir, "curated_relations"), candidates
    )


def evidence_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pairs that most papers support but clinical findings have not established."""
    clinical_spec = ObservationSpec(
        read_table(spark, data_dir, "co_diagnoses"), *DIAGNOSIS_ENDPOINT_COLS
    )
    agg_cols = [WEIGHT, "_max_published_on"]
    paper_spec = ObservationSpec(
        read_table(spark, data_dir, "paper_mentions"), *MENTION_ENDPOINT_COLS, agg_cols
    )
    hooks = HookBundle(rules.clinical_findings("obs_id"), rules.paper_stances())
    novel_pairs = write_novel_relations(
        clinical_spec, paper_spec, new_scratch_path(spark, "novel-relations"), hooks
    )
    return novel_pairs.select(*PAIR_COLUMNS, "sentence", *agg_cols)


def relation_table_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clinical relations, run discovery against curated ones and classify each candidate."""
    hooks = rules.CORROBORATED_FINDINGS
    candidates_path = new_scratch_path(spark, "clinical-relations")
    clinical_spec = ObservationSpec(
        read_table(spark, data_dir, "co_diagnoses"), *DIAGNOSIS_ENDPOINT_COLS
    )
    candidates = write_relations(clinical_spec, candidates_path, hooks.for_candidates)
    curated_path = table_path(data_dir, "curated_relations")
    write_novel_from_tables(
        spark,
        curated_path,
        candidates_path,
        new_scratch_path(spark, "novel-relations"),
        hooks,
    )
    outcomes = discovery.classify_candidates(
        read_relations(spark, curated_path), candidates, hooks
    )
    return outcomes.select(
        *PAIR_COLUMNS, POSITIVE_WITNESS_COL, NEGATIVE_WITNESS_COL, WEIGHT, "outcome"
    )


def literature_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pairs co-mentioned in paper sentences that are not known from the edge list."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("paper_mentions", "disease_names")
    )
    known_pairs = discovery.known_relations(inputs.edge_counts(spark, data_dir))
    novel_pairs = discovery.novel_relations(known_pairs, co_mentions(*tables))
    return write_table(novel_pairs, new_scratch_path(spark, "literature-pairs"))


def novel_pair_comorbidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each novel pair's co-occurrence in patients with that expected by chance."""
    histories = build_patient_histories(
        read_table(spark, data_dir, "co_diagnoses"), *DIAGNOSIS_ENDPOINT_COLS
    )
    return compute_comorbidity(inputs.novel_pairs(spark, data_dir), histories)


def evidence_hook_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run discovery requiring at least two edges per known pair and two walks per candidate."""
    hooks = HookBundle(
        known=Hooks(
            positive=rules.make_constant_witness("edge"),
            validator=rules.make_min_count_validator("edge", 2),
        ),
        candidate=Hooks(
            positive=rules.make_constant_witness("walk"),
            validator=rules.make_min_count_validator("walk", 2),
        ),
    )
    return discovery.discover(inputs.edge_counts(spark, data_dir), hooks)


def table_edge_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run discovery on friend requests, treating each as an edge from sender to recipient."""
    edges = table_edges(
        read_table(spark, data_dir, "friendships"), *FRIEND_ENDPOINT_COLS
    )
    return discovery.discover(count_edges(edges))


def order_sequence_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5000 product pairs most often two order lines apart but never adjacent."""
    line_items = read_table(spark, data_dir, "lineitem")
    edge_counts = count_consecutive_edges(
        line_items, "l_orderkey", "l_linenumber", "l_partkey"
    )
    return top_k_ranked(
        strongest_discoveries(edge_counts), weight_desc_order(), EXPORT_SIZE
    )


def validated_walk_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run discovery over the diagnosis pairs that are confirmed more often than ruled out."""
    edges = materialize(inputs.read_diagnosis_edges(spark, data_dir, "finding"))
    hooks = rules.clinical_findings("finding")
    trusted_pairs = validate(
        build_relations(edges, "src", "dst", hooks), hooks.validator
    )
    return discovery.discover_from_trusted_pairs(count_edges(edges), trusted_pairs)


def patient_trajectory_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unrecorded links implied by two-hop patient diagnosis trajectories within 90 days."""
    edges = inputs.read_diagnosis_edges(spark, data_dir, "patient_id", "observed_at")
    return find_unrecorded_trajectories(edges).withColumnsRenamed(
        {"src": "from_code", "dst": "to_code"}
    )


def per_site_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run discovery separately per site and return the pairs found by at least two sites."""
    return discovery.replicated_discoveries(
        count_edges(inputs.edges(spark, data_dir), by=["site"])
    )


def novel_pair_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the intermediate codes on each novel pair's walks."""
    return discovery.explain_novel_pairs(inputs.edge_counts(spark, data_dir))


def hypothesis_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each pair mentioned in papers as known, novel or unsupported in the graph."""
    mentions = read_table(spark, data_dir, "paper_mentions").dropna(
        subset=MENTION_ENDPOINT_COLS
    )
    hypotheses = mentions.groupBy(*pair_of(*MENTION_ENDPOINT_COLS)).agg(
        count("*").alias("mentions")
    )
    return discovery.check_hypotheses(hypotheses, inputs.edge_counts(spark, data_dir))
