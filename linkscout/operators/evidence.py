"""User-defined hooks for extracting evidence and validating relations.

A *witness* hook maps one observation to an evidence value, or to null if there is none. A
*validator* accepts or rejects a relation based on its positive and negative witness lists. Both
are column functions, so Spark compiles them into the query plan; ``python_witness`` and
``python_validator`` wrap row-at-a-time functions as UDFs. Hooks must be deterministic.
"""

from __future__ import annotations

import importlib
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, size, udf

from linkscout.functions.lists import items

POSITIVE_WITNESS_COL = "_positive_witness"
NEGATIVE_WITNESS_COL = "_negative_witness"

Witness = Callable[[Column], Column]
Validator = Callable[[Column, Column], Column]
PythonWitness = Callable[[Row], Any]
PythonValidator = Callable[[list, list], bool | None]


@dataclass(frozen=True)
class WeightedWitnesses:
    """A relation's positive or negative ``witnesses``, each with multiplicity ``times``."""

    witnesses: Column
    times: Column | int = 1

    def count(self, evidence: object = None) -> Column:
        """Return the weighted witness count, limited to those equal to ``evidence`` if given."""
        witnesses = items(self.witnesses)
        if evidence is not None:
            witnesses = F.filter(witnesses, lambda witness: witness == evidence)
        return size(witnesses) * self.times


@dataclass(frozen=True)
class CountingValidator:
    """A validator whose ``rule`` takes two ``WeightedWitnesses``; also usable as a decorator.

    It accepts witness lists like any other validator. When edges or walks are already aggregated,
    it uses the counts directly instead of building the lists.
    """

    rule: Callable[[WeightedWitnesses, WeightedWitnesses], Column]

    def __call__(self, positive: Column, negative: Column) -> Column:
        return self.rule(WeightedWitnesses(positive), WeightedWitnesses(negative))


@dataclass(frozen=True)
class Hooks:
    """Hooks for one side (known or candidate). The defaults emit no evidence and accept everything.

    A witness hook receives a struct of ``a_node``, ``b_node`` and the observation's public
    attributes.
    """

    positive: Witness | None = None
    negative: Witness | None = None
    validator: Validator | None = None

    @classmethod
    def from_python(
        cls,
        positive: PythonWitness | None = None,
        negative: PythonWitness | None = None,
        validator: PythonValidator | None = None,
    ) -> Hooks:
        """Build hooks from plain Python functions, converting their evidence to strings."""
        return cls(
            positive and python_witness(positive),
            negative and python_witness(negative),
            validator and python_validator(validator),
        )

    @property
    def witnesses(self) -> dict[str, Witness | None]:
        """The witness hooks, keyed by output column name."""
        return {
            POSITIVE_WITNESS_COL: self.positive,
            NEGATIVE_WITNESS_COL: self.negative,
        }

    @property
    def gives_evidence(self) -> bool:
        """Whether either witness hook is set."""
        return self.positive is not None or self.negative is not None

    @property
    def needs_lists(self) -> bool:
        """Whether the validator requires full witness lists rather than counts."""
        return not (
            self.validator is None or isinstance(self.validator, CountingValidator)
        )

    def accepts_repeats(self, observation: Column, count: Column) -> Column:
        """Validate ``count`` identical observations; requires ``needs_lists`` to be false."""
        if self.validator is None:
            return lit(True)
        weighted_witnesses = [
            WeightedWitnesses(
                array(hook(observation)) if hook else empty_witness_array(), count
            )
            for hook in self.witnesses.values()
        ]
        return self.validator.rule(*weighted_witnesses).eqNullSafe(True)

    def require_bounded(self, cap: int | None) -> None:
        """Raise ``ValueError`` if witness hooks are set without a cap to bound the list length."""
        if cap is None and self.gives_evidence:
            raise ValueError(
                "witness lists need a cap; sample_witnesses works without one"
            )


NO_HOOKS = Hooks()


@dataclass(frozen=True)
class HookBundle:
    """The hooks for known relations and for candidates."""

    known: Hooks = NO_HOOKS
    candidate: Hooks = NO_HOOKS

    @property
    def validates(self) -> bool:
        """Whether either side has a validator; without one, hooks do not affect discovery."""
        return self.known.validator is not None or self.candidate.validator is not None

    @property
    def for_candidates(self) -> Hooks:
        """The candidate hooks, with unset witness hooks falling back to those of ``known``."""
        return Hooks(
            self.candidate.positive or self.known.positive,
            self.candidate.negative or self.known.negative,
            self.candidate.validator,
        )


DEFAULT_BUNDLE = HookBundle()


def load_hooks(import_path: str) -> HookBundle:
    """Load user-defined hooks from ``module:name`` or ``module``.

    The first form names a ``HookBundle``. The second loads the module's functions
    ``known_positive``, ``known_negative`` and ``known_validator``, and their ``candidate_``
    equivalents; at least one of the six must be defined.
    """
    module_name, _, bundle_name = import_path.partition(":")
    try:
        module = importlib.import_module(module_name)
    except (ImportError, ValueError) as error:
        raise ValueError(f"cannot load hooks from {import_path!r}: {error}") from error
    if bundle_name:
        bundle = getattr(module, bundle_name, None)
        if not isinstance(bundle, HookBundle):
            raise ValueError(
                f"cannot load hooks from {import_path!r}: that is no HookBundle"
            )
        return bundle
    roles = ("positive", "negative", "validator")
    known, candidate = (
        Hooks(*[getattr(module, f"{side}_{role}", None) for role in roles])
        for side in ("known", "candidate")
    )
    if known == candidate == NO_HOOKS:
        raise ValueError(
            f"cannot load hooks from {import_path!r}: it defines none of the six"
        )
    return HookBundle(known, candidate)


def python_witness(hook: PythonWitness, evidence_type: str = "string") -> Witness:
    """Wrap a ``Row`` function as a UDF, converting results to strings unless another type is given."""

    def extract_as_string(row: Row) -> str | None:
        evidence = hook(row)
        return None if evidence is None else str(evidence)

    return udf(
        extract_as_string if evidence_type == "string" else hook,
        evidence_type,
        useArrow=True,
    )


def python_validator(rule: PythonValidator) -> Validator:
    """Wrap a function of two witness lists as a UDF, passing null lists as empty ones."""

    def accepts(positive: list | None, negative: list | None) -> bool:
        return bool(rule(positive or [], negative or []))

    return udf(accepts, "boolean", useArrow=True)


def empty_witness_array() -> Column:
    """Return the empty witness list used when a hook is unset."""
    return array().cast("array<string>")


def is_accepted(validator: Validator | None) -> Column:
    """Apply ``validator`` to the witness columns, or return a true literal if it is ``None``."""
    return (
        lit(True)
        if validator is None
        else validator(col(POSITIVE_WITNESS_COL), col(NEGATIVE_WITNESS_COL))
    )


def filter_accepted(relations: DataFrame, validator: Validator | None) -> DataFrame:
    """Keep the relations that ``validator`` accepts; a null result counts as a rejection."""
    return relations.filter(is_accepted(validator))


def drop_witness_columns(relations: DataFrame) -> DataFrame:
    """Drop the positive and negative witness columns."""
    return relations.drop(POSITIVE_WITNESS_COL, NEGATIVE_WITNESS_COL)


def validate(relations: DataFrame, validator: Validator | None = None) -> DataFrame:
    """Keep the accepted relations and drop their witness columns."""
    return drop_witness_columns(filter_accepted(relations, validator))
