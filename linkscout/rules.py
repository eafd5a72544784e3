"""Built-in witness extractors and validators for clinical, paper and curated evidence."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column, Row
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_max,
    coalesce,
    isnan,
    lit,
    size,
    when,
)

from linkscout.functions.lists import items
from linkscout.operators.evidence import (
    CountingValidator,
    HookBundle,
    Hooks,
    PythonWitness,
    WeightedWitnesses,
    Validator,
    Witness,
)

# Pickle the Python rules by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# SQL equivalent of ``majority``.
MAJORITY_SQL = (
    "size(array_compact(coalesce(positive, array())))"
    " > size(array_compact(coalesce(negative, array())))"
)


def make_field_witness(evidence_field: str, filter_field: str, value: str) -> Witness:
    """Build a witness that returns ``evidence_field`` when ``filter_field`` equals ``value``."""
    return lambda row: when(row[filter_field] == value, row[evidence_field])


def make_constant_witness(evidence: str) -> Witness:
    """Build a witness that returns the same string for every observation."""
    return lambda row: lit(evidence)


def make_confident_date_witness(stance: str, min_confidence: float = 0.5) -> Witness:
    """Build a witness that returns the publication date of confident mentions with ``stance``."""

    def witness(row: Column) -> Column:
        # Spark treats NaN as greater than any number, so exclude it explicitly.
        is_confident = (row["confidence"] >= min_confidence) & ~isnan(row["confidence"])
        return when(is_confident & (row["stance"] == stance), row["published_on"])

    return witness


@CountingValidator
def majority(positive: WeightedWitnesses, negative: WeightedWitnesses) -> Column:
    """Accept when positive witnesses outnumber negative ones, counting duplicates."""
    return positive.count() > negative.count()


def distinct_majority(positive: Column, negative: Column) -> Column:
    """Accept when distinct positive witnesses outnumber distinct negative ones."""
    return majority(array_distinct(positive), array_distinct(negative))


def last_word_supports(positive: Column, negative: Column) -> Column:
    """Accept when some positive witness is strictly greater than every negative one."""
    max_positive = array_max(positive)
    return coalesce(max_positive > array_max(negative), max_positive.isNotNull())


def make_min_count_validator(evidence: str, min_count: int) -> Validator:
    """Build a validator requiring at least ``min_count`` positive occurrences of ``evidence``."""
    return CountingValidator(
        lambda positive, negative: positive.count(evidence) >= min_count
    )


def make_undisputed_validator(min_count: int) -> Validator:
    """Build a validator requiring at least ``min_count`` positive and no negative witnesses."""
    return CountingValidator(
        lambda positive, negative: (positive.count() >= min_count)
        & (negative.count() == 0)
    )


def corroborated(positive: Column, negative: Column) -> Column:
    """Accept when at least two distinct witnesses are only positive, by exact string match."""
    return size(array_except(items(positive), items(negative))) >= 2


def round_trip(row: Column) -> Column:
    """Return a witness for observations that start and end at the same node."""
    return when(row["a_node"] == row["b_node"], "round trip")


def make_note_marker_witness(sign: str) -> PythonWitness:
    """Build a Python witness extracting the first test marker with ``sign``, e.g. ``+kelt``."""

    def witness(row: Row) -> str | None:
        for token in (row["note"] or "").split(" "):
            if token.startswith(sign) and token != sign:
                return token.removeprefix(sign).lower()
        return None

    return witness


def two_unopposed(positive: list[str | None], negative: list[str | None]) -> bool:
    """Accept when at least two distinct normalized witnesses are only positive. Runs in Python."""

    def normalize(witnesses: list[str | None]) -> set[str]:
        return {
            witness.strip(" ").lower() for witness in witnesses if witness is not None
        }

    return len(normalize(positive) - normalize(negative)) >= 2


def clinical_findings(evidence_field: str = "site") -> Hooks:
    """Build hooks that accept a pair when confirmed findings outnumber ruled-out ones."""
    return Hooks(
        make_field_witness(evidence_field, "finding", "confirmed"),
        make_field_witness(evidence_field, "finding", "ruled_out"),
        majority,
    )


def paper_stances() -> Hooks:
    """Build hooks that accept a pair when more distinct papers support it than refute it."""
    return Hooks(
        make_field_witness("paper_id", "stance", "supports"),
        make_field_witness("paper_id", "stance", "refutes"),
        distinct_majority,
    )


# Edge lists: a known pair needs two edges; a candidate needs ten walks between distinct endpoints.
REPEATED_EVIDENCE = HookBundle(
    known=Hooks(
        make_constant_witness("edge"), validator=make_min_count_validator("edge", 2)
    ),
    candidate=Hooks(
        make_constant_witness("walk"), round_trip, make_undisputed_validator(10)
    ),
)

# Clinical findings: a known pair needs a majority of findings; a candidate needs two sites.
CORROBORATED_FINDINGS = HookBundle(clinical_findings(), Hooks(validator=corroborated))
