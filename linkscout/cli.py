"""Command-line interface: ``python -m linkscout <job> ...``."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from linkscout.functions.pairs import DEFAULT_CAP, WEIGHT
from linkscout.jobs import (
    dictionaries,
    discovery,
    export,
    history,
    models,
    refresh,
    search,
)
from linkscout.operators.discovery import Caps, discover
from linkscout.operators.evidence import DEFAULT_BUNDLE, HookBundle, load_hooks
from linkscout.operators.ranking import EXPORT_SIZE
from linkscout.operators.similarity import rank_by_jaccard
from linkscout.plans import inputs
from linkscout.plans.catalog import all_plans, parse_arguments
from linkscout.scratch import scratch_scope
from linkscout.session import build_session
from linkscout.sources.dictionaries import ENTRY_READERS, read_dictionary
from linkscout.sources.edge_list import EdgeList
from linkscout.sources.store import TableStore
from linkscout.sources.tables import read_table, stream_table, write_table
from linkscout.streaming import edges, observations, searches
from linkscout.streaming.runner import await_streams

Arguments = argparse.Namespace


def _parse_cap(text: str) -> int | None:
    return None if text == "none" else int(text)


def _parse_hooks(address: str) -> HookBundle:
    try:
        return load_hooks(address)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


# The (train, score) functions for each model kind.
MODELS = {
    "links": (models.train_link_model, models.score_links),
    "latent": (models.train_latent_model, models.suggest_latent_links),
    "validator": (models.train_validator, models.judge_relations),
    "witness": (models.train_witness, models.read_mentions),
}

_CAP_OPTION_SPEC = {"type": _parse_cap, "default": DEFAULT_CAP, "metavar": "N"}

OPTIONS = {
    "edges": {
        "required": True,
        "help": "text file or folder with one 'SRC DST' per line",
    },
    "table": {"required": True, "help": "input Parquet table"},
    "data-dir": {"required": True, "help": "folder of input Parquet tables"},
    "files": {
        "required": True,
        "help": "folder of files that each hold one JSON object",
    },
    "names": {"required": True, "help": "JSON files that map names to codes"},
    "labels": {"required": True, "help": "JSON files that map codes to labels"},
    "descriptions": {
        "required": True,
        "help": "JSON files that map codes to lists of lines",
    },
    "kind": {"required": True, "choices": list(ENTRY_READERS)},
    "text": {"required": True, "help": "what to search for"},
    "source": {"required": True, "help": "one endpoint column"},
    "target": {"required": True, "help": "the other endpoint column"},
    "delivery": {
        "required": True,
        "help": "a name under which this change is applied only once",
    },
    "store": {"required": True, "help": "folder of a table store"},
    "store-table": {
        "required": True,
        "help": "one of the store's tables, such as novel",
    },
    "name": {"required": True, "choices": sorted(all_plans()), "metavar": "PLAN"},
    "export": {"required": True, "help": "CSV folder to refresh"},
    "rejected": {"required": True, "help": "table that lists what could not be read"},
    "known": {"required": True, "help": "Parquet table of known relations"},
    "candidates": {"required": True, "help": "Parquet table of candidate relations"},
    "model": {"required": True, "help": "folder of a trained model"},
    "model-kind": {"required": True, "choices": list(MODELS)},
    "now": {
        "type": datetime.fromisoformat,
        "help": "the moment that a link model looks back from",
    },
    "hooks": {
        "type": _parse_hooks,
        "default": DEFAULT_BUNDLE,
        "help": "your rules, as module[:name]",
    },
    "side": {
        "choices": ["known", "candidate"],
        "default": "known",
        "help": "whose hooks to use",
    },
    "argument": {
        "action": "append",
        "default": [],
        "help": "for the plan, such as entity=12",
    },
    "quarantine": {"help": "table for malformed lines (default: beside the output)"},
    "strict": {"action": "store_true", "help": "fail on a malformed line"},
    "entity": {"help": "rank only the rows that touch this node"},
    "aggregates": {
        "nargs": "*",
        "default": [WEIGHT],
        "help": "such as _weight _sum_cost",
    },
    "size": {
        "type": int,
        "default": EXPORT_SIZE,
        "help": "how many relations to export",
    },
    "cap": {**_CAP_OPTION_SPEC, "help": "drop pairs of this weight or more, or 'none'"},
    "known-cap": {
        **_CAP_OPTION_SPEC,
        "help": "drop known pairs of this weight or more, or 'none'",
    },
    "candidate-cap": {
        **_CAP_OPTION_SPEC,
        "help": "drop candidates of this weight or more, or 'none'",
    },
    "interval": {"help": "keep running with this trigger, such as '1 minute'"},
    "files-per-trigger": {"type": int, "help": "the most files in one micro-batch"},
}

_EDGE_OPTIONS = ("edges", "quarantine", "strict")
_CAP_OPTIONS = ("known-cap", "candidate-cap")
_DICTIONARY_OPTIONS = ("names", "labels", "descriptions")
_STREAM_OPTIONS = ("data-dir", "interval", "files-per-trigger")

Command = Callable[[SparkSession, Arguments], object]
COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def register_command(name: str, *options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand with the given ``OPTIONS``; all take ``--output``."""

    def register(handler: Command) -> Command:
        COMMANDS[name] = (handler, options)
        return handler

    return register


@register_command("discover", *_EDGE_OPTIONS, *_CAP_OPTIONS, "hooks")
def _discover(spark: SparkSession, args: Arguments) -> None:
    """Write the novel pairs of an edge list."""
    discovery.write_novel_pairs(
        spark,
        _edge_list_from_args(args),
        args.output,
        args.hooks,
        _caps_from_args(args),
    )


@register_command("known", *_EDGE_OPTIONS, "cap", "hooks")
def _known(spark: SparkSession, args: Arguments) -> None:
    """Write the known relations of an edge list."""
    hooks = args.hooks.known
    discovery.write_known_relations(
        spark, _edge_list_from_args(args), args.output, hooks, args.cap
    )


@register_command("candidates", *_EDGE_OPTIONS, "cap", "hooks")
def _write_candidates(spark: SparkSession, args: Arguments) -> None:
    """Write the candidate relations of an edge list."""
    hooks = args.hooks.for_candidates
    discovery.write_candidate_relations(
        spark, _edge_list_from_args(args), args.output, hooks, args.cap
    )


@register_command("scan-edges", *_EDGE_OPTIONS)
def _scan_edges(spark: SparkSession, args: Arguments) -> None:
    """Write an edge list as a table."""
    discovery.write_edges(spark, _edge_list_from_args(args), args.output)


@register_command(
    "relations", "table", "source", "target", "aggregates", "cap", "hooks", "side"
)
def _write_relations(spark: SparkSession, args: Arguments) -> None:
    """Write one relation per pair of any table."""
    table = spark.read.parquet(args.table)
    spec = discovery.ObservationSpec(table, args.source, args.target, args.aggregates)
    hooks = args.hooks.known if args.side == "known" else args.hooks.for_candidates
    discovery.write_relations(spec, args.output, hooks, args.cap)


@register_command("discover-tables", "known", "candidates", "hooks")
def _discover_tables(spark: SparkSession, args: Arguments) -> None:
    """Write the novel relations of two stored relation tables."""
    discovery.write_novel_from_tables(
        spark, args.known, args.candidates, args.output, args.hooks
    )


@register_command("train", "model-kind", "table", "now")
def _train(spark: SparkSession, args: Arguments) -> None:
    """Train a model on a table, and save it in the new folder that the output names."""
    train, _ = MODELS[args.model_kind]
    train(spark.read.parquet(args.table), args.output, *_get_as_of_args(args))


@register_command("score", "model-kind", "model", "table", "now")
def _score(spark: SparkSession, args: Arguments) -> None:
    """Apply a saved model to a table."""
    _, score = MODELS[args.model_kind]
    write_table(
        score(spark.read.parquet(args.table), args.model, *_get_as_of_args(args)),
        args.output,
    )


@register_command("discover-claims", "model", "table", "known")
def _discover_claims(spark: SparkSession, args: Arguments) -> None:
    """Write the unknown pairs that a saved witness finds supported in a table of mentions."""
    mentions = spark.read.parquet(args.table)
    known = spark.read.parquet(args.known)
    models.discover_with_witness(mentions, known, args.model, args.output)


@register_command("rank", "table", "source", "target", "entity")
def _rank(spark: SparkSession, args: Arguments) -> None:
    """Rank a table's links by the overlap of their ends' neighbourhoods."""
    table = spark.read.parquet(args.table)
    write_table(
        rank_by_jaccard(table, args.source, args.target, args.entity), args.output
    )


@register_command("export", *_EDGE_OPTIONS, "labels", "size", *_CAP_OPTIONS, "hooks")
def _export(spark: SparkSession, args: Arguments) -> None:
    """Export the strongest novel links as a labelled CSV."""
    export.export_top_discoveries(
        spark,
        _edge_list_from_args(args),
        args.labels,
        args.output,
        args.size,
        _caps_from_args(args),
        args.hooks,
    )


@register_command("publish", *_EDGE_OPTIONS, "labels", *_CAP_OPTIONS, "hooks")
def _publish(spark: SparkSession, args: Arguments) -> None:
    """Publish the ranking of all novel links."""
    novel = discover(
        _edge_list_from_args(args).edge_counts(spark), args.hooks, _caps_from_args(args)
    )
    export.publish_ranking(
        novel, read_dictionary(spark, args.labels, "labels"), args.output
    )


@register_command(
    "search",
    "text",
    *_EDGE_OPTIONS,
    *_DICTIONARY_OPTIONS,
    "export",
    *_CAP_OPTIONS,
    "hooks",
)
def _search(spark: SparkSession, args: Arguments) -> None:
    """Answer one search, print the report and refresh the export."""
    paths = search.DictionaryPaths(args.names, args.labels, args.descriptions)
    response = search.search_entity(
        spark,
        args.text,
        _edge_list_from_args(args),
        paths,
        args.export,
        args.output,
        _caps_from_args(args),
        args.hooks,
    ).first()
    print(response.report or response.status)


@register_command(
    "answer-and-export",
    "table",
    *_EDGE_OPTIONS,
    *_DICTIONARY_OPTIONS,
    "export",
    *_CAP_OPTIONS,
    "hooks",
)
def _answer_and_export(spark: SparkSession, args: Arguments) -> None:
    """Answer a table of search requests into an outbox, and refresh the export."""
    requests = spark.read.parquet(args.table)
    paths = search.DictionaryPaths(args.names, args.labels, args.descriptions)
    search.answer_and_export(
        requests,
        _edge_list_from_args(args),
        paths,
        args.export,
        args.output,
        _caps_from_args(args),
        args.hooks,
    )


@register_command(
    "answer", "table", *_EDGE_OPTIONS, "names", "descriptions", *_CAP_OPTIONS, "hooks"
)
def _answer(spark: SparkSession, args: Arguments) -> None:
    """Answer a table of search requests into an outbox."""
    search.answer_backlog(
        spark.read.parquet(args.table),
        read_dictionary(spark, args.names, "names"),
        _edge_list_from_args(args).edge_counts(spark),
        read_dictionary(spark, args.descriptions, "descriptions"),
        args.output,
        _caps_from_args(args),
        args.hooks,
    )


@register_command("intake", "table")
def _ingest_requests(spark: SparkSession, args: Arguments) -> None:
    """Sort a table of raw posts into requests and a quarantine."""
    search.take_in_posts(spark.read.parquet(args.table), args.output)


@register_command("load-dictionary", "files", "kind", "rejected")
def _load_dictionary(spark: SparkSession, args: Arguments) -> None:
    """Write the entries of JSON dictionary files as a table."""
    dictionaries.load_dictionary_files(
        spark, args.files, args.kind, args.output, args.rejected
    )


@register_command("revise-labels", "table")
def _revise_labels(spark: SparkSession, args: Arguments) -> None:
    """Apply a table of label revision files to the stored labels."""
    dictionaries.revise_labels(
        TableStore(spark, args.output), spark.read.parquet(args.table)
    )


@register_command("add-edges", *_EDGE_OPTIONS, "delivery", *_CAP_OPTIONS)
def _add_edges(spark: SparkSession, args: Arguments) -> None:
    """Add a delivery of edges to the stored discoveries."""
    store = TableStore(spark, args.output)
    refresh.add_edges(
        store,
        _edge_list_from_args(args).edges(spark),
        args.delivery,
        _caps_from_args(args),
    )


@register_command("withdraw-edges", *_EDGE_OPTIONS, "delivery", *_CAP_OPTIONS)
def _withdraw_edges(spark: SparkSession, args: Arguments) -> None:
    """Take edges out of the stored discoveries."""
    store = TableStore(spark, args.output)
    refresh.withdraw_edges(
        store,
        _edge_list_from_args(args).edges(spark),
        args.delivery,
        _caps_from_args(args),
    )


@register_command("backfill", "table", *_CAP_OPTIONS)
def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Complete the history of discovery from a table of edge lines."""
    history.backfill_history(
        spark.read.parquet(args.table), args.output, _caps_from_args(args)
    )


@register_command("snapshot", "store", "store-table")
def _snapshot(spark: SparkSession, args: Arguments) -> None:
    """Copy a table of a store to plain Parquet, for other tools to read."""
    write_table(TableStore(spark, args.store).read(args.store_table), args.output)


@register_command("plan", "name", "data-dir", "argument")
def _run_plan(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made analysis of a data folder, and write its result."""
    plan = all_plans()[args.name]
    write_table(
        plan(spark, args.data_dir, **parse_arguments(plan, args.argument)), args.output
    )


@register_command("stream-known", *_STREAM_OPTIONS, "rejected", "cap")
def _stream_known(spark: SparkSession, args: Arguments) -> None:
    """Keep the known relations current."""
    start = edges.start_known_relations
    _run_stream(
        spark, args, "edge_lines", start, quarantine=args.rejected, cap=args.cap
    )


@register_command("stream-novel", *_STREAM_OPTIONS, *_CAP_OPTIONS)
def _stream_novel(spark: SparkSession, args: Arguments) -> None:
    """Keep the novel pairs current."""
    _run_stream(
        spark, args, "edge_lines", edges.start_novel_pairs, caps=_caps_from_args(args)
    )


@register_command("stream-alerts", *_STREAM_OPTIONS, "cap")
def _stream_alerts(spark: SparkSession, args: Arguments) -> None:
    """Raise an alert when a proposed link is first reported."""
    _run_stream(spark, args, "edge_lines", edges.start_confirmations, cap=args.cap)


@register_command("stream-verdicts", *_STREAM_OPTIONS, "cap")
def _stream_verdicts(spark: SparkSession, args: Arguments) -> None:
    """Keep the verdict on each pair of diagnoses current."""
    _run_stream(spark, args, "co_diagnoses", observations.start_verdicts, cap=args.cap)


@register_command("stream-weeks", *_STREAM_OPTIONS)
def _stream_weeks(spark: SparkSession, args: Arguments) -> None:
    """Build weekly relations by event time."""
    _run_stream(spark, args, "co_diagnoses", observations.start_weekly_relations)


@register_command("stream-walks", *_STREAM_OPTIONS)
def _stream_walks(spark: SparkSession, args: Arguments) -> None:
    """Emit the two-step walks of patients as they happen."""
    _run_stream(spark, args, "co_diagnoses", observations.start_patient_walks)


@register_command("stream-sessions", *_STREAM_OPTIONS)
def _stream_sessions(spark: SparkSession, args: Arguments) -> None:
    """Group searches into sessions."""
    _run_stream(spark, args, "search_requests", searches.start_sessions)


@register_command("stream-trending", *_STREAM_OPTIONS)
def _stream_trending(spark: SparkSession, args: Arguments) -> None:
    """Keep the daily lists of the most searched entities current."""
    names = read_table(spark, args.data_dir, "disease_names")
    _run_stream(spark, args, "search_requests", searches.start_trending, names=names)


@register_command("stream-service", *_STREAM_OPTIONS, *_CAP_OPTIONS, "hooks")
def _stream_service(spark: SparkSession, args: Arguments) -> None:
    """Answer raw search posts as they arrive."""
    static_inputs = {
        "names": read_table(spark, args.data_dir, "disease_names"),
        "edge_counts": inputs.edge_counts(spark, args.data_dir),
        "descriptions": read_table(spark, args.data_dir, "disease_descriptions"),
        "hooks": args.hooks,
    }
    _run_stream(
        spark,
        args,
        "request_posts",
        searches.start_search_service,
        caps=_caps_from_args(args),
        **static_inputs,
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(
        prog="linkscout", description="Link discovery on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
        subparser.add_argument("--output", required=True, help="where the result goes")
        subparser.add_argument(
            "--conf", action="append", default=[], help="a Spark setting, KEY=VALUE"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    spark = build_session(dict(setting.split("=", 1) for setting in args.conf))
    with scratch_scope():
        args.run(spark, args)


def _edge_list_from_args(args: Arguments) -> EdgeList:
    quarantine_path = args.quarantine or f"{args.output.rstrip('/')}.malformed"
    return EdgeList(args.edges, quarantine_path, args.strict)


def _caps_from_args(args: Arguments) -> Caps:
    return Caps(args.known_cap, args.candidate_cap)


def _get_as_of_args(args: Arguments) -> list[datetime]:
    """Return the extra as-of timestamp argument, which only the link model's jobs take."""
    return (
        [args.now or datetime.now(timezone.utc)] if args.model_kind == "links" else []
    )


def _run_stream(
    spark: SparkSession, args: Arguments, table: str, start: Callable, **kwargs
) -> None:
    stream_df = stream_table(spark, args.data_dir, table, args.files_per_trigger)
    await_streams(
        start(stream_df, output=args.output, interval=args.interval, **kwargs)
    )
