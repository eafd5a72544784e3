"""Strict parsing of JSON objects with Spark's built-in parser.

``from_json`` alone is too permissive for validation: it parses ``17`` and ``"17"`` as the same
string, and ignores trailing content after the first value. Prefixing every string literal with a
marker character solves both problems. A parsed value that starts with the marker was a string,
and an unmarked sentinel object appended to the input cannot have come from the input itself.

Spark's parser rejects very long keys and numbers and very deep nesting. ``with_json_members``
reparses the few long inputs that it rejects, using a fallback parser without those limits.
"""

from __future__ import annotations

import json
import re
import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    btrim,
    concat,
    expr,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    map_contains_key,
    map_entries,
    regexp_replace,
    substr,
    transform,
    try_element_at,
    udf,
    when,
)

from linkscout.functions.columns import evaluate_once
from linkscout.scratch import materialize

# Pickle the fallback parser by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STRING_MARKER = "s"
_STRING_LITERAL = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Inputs shorter than this cannot hit any of Spark's parser limits.
_SAFE_PARSE_BYTES = 1000

_TOKEN = re.compile(
    r"""[ \t\n\r]*(?:
        (?P<string>"[^"\\\x00-\x1f]*(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*)*")
        | (?P<scalar>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)
        | (?P<mark>[][{}:,]))""",
    re.VERBOSE,
)

# Parser transition table for objects and arrays: state -> {allowed token: next state}.
_GRAMMAR = {
    "start": {"{": "end"},
    "end": {},
    "{": {"string": "key", "}": None},
    "key": {":": "colon"},
    "colon": dict.fromkeys(["string", "scalar", "{", "["], "member"),
    "member": {",": "next member", "}": None},
    "next member": {"string": "key"},
    "[": dict.fromkeys(["string", "scalar", "{", "["], "item") | {"]": None},
    "item": {",": "next item", "]": None},
    "next item": dict.fromkeys(["string", "scalar", "{", "["], "item"),
}


def with_json_members(df: DataFrame) -> DataFrame:
    """Parse ``body`` into ``members`` like ``parse_object_members``, but without parser limits."""
    return reparse_oversized(
        materialize(df.withColumn("members", parse_object_members("body")))
    )


def reparse_oversized(parsed_df: DataFrame) -> DataFrame:
    """Reparse each long ``body`` with null ``members``; ``parsed_df`` is scanned several times."""
    is_long = expr(f"nvl(octet_length(body), 0) >= {_SAFE_PARSE_BYTES}")
    has_closing_brace = btrim("body", lit(" \t\n\r")).endswith("}")
    needs_reparse = isnull("members") & is_long & has_closing_brace
    if parsed_df.filter(needs_reparse).isEmpty():
        return parsed_df
    reparse_udf = udf(
        limitless_members, "array<struct<key: string, value: string>>", useArrow=True
    )
    reparsed_df = parsed_df.filter(needs_reparse).withColumn(
        "members", reparse_udf(_mark_string_literals("body"))
    )
    return parsed_df.filter(~needs_reparse).union(materialize(reparsed_df))


def limitless_members(text: str) -> list[tuple[str, str | None]] | None:
    """The keys and values of exactly one JSON object; strings decoded, other values as written."""
    state_stack, members, pos = ["start"], [], 0
    while token := _TOKEN.match(text, pos):
        token_type = token["mark"] or token.lastgroup
        pos = token.end()
        state = state_stack.pop()
        is_top_level = len(state_stack) == 1
        if token_type not in _GRAMMAR[state]:
            return None
        next_state = _GRAMMAR[state][token_type]
        if is_top_level and next_state == "key":
            key = token["string"]
        elif is_top_level and next_state == "colon":
            value_start = pos
        elif is_top_level and state == "member":
            members.append(
                (
                    _decode_value(key),
                    _decode_value(text[value_start : token.start()].strip()),
                )
            )
        state_stack += [next_state] * (next_state is not None) + [token_type] * (
            token_type in ("{", "[")
        )
    return (
        members if state_stack == ["end"] and not text[pos:].strip(" \t\n\r") else None
    )


def parse_object_members(text: Column | str) -> Column:
    """The members of ``text`` in order, repeats kept; null unless it is exactly one JSON object.

    Each member is a struct of ``key`` and ``value``, to be decoded with the ``as_`` functions.
    """
    wrapped = concat(lit("["), _mark_string_literals(text), lit(',{"end":0}]'))
    parsed = from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)

    def extract_members(objects: Column) -> Column:
        is_single_object = map_contains_key(get(objects, 1), "end")
        return when(is_single_object, map_entries(get(objects, 0)))

    return evaluate_once(parsed, extract_members)


def member(members: Column | str, key: str) -> Column:
    """Return the value of the last member named ``key``, or null if there is none."""
    matches = F.filter(members, lambda entry: entry["key"] == _STRING_MARKER + key)
    return try_element_at(matches, lit(-1))["value"]


def as_text(value: Column) -> Column:
    """Strip the marker from a key or string value; return null for any other type."""
    return when(value.startswith(_STRING_MARKER), substr(value, lit(2)))


def as_integer_text(value: Column) -> Column:
    """Return an integer value as a decimal string, or null for any other type."""
    return when(value.rlike(r"\A-?[0-9]+\z"), value)


def as_text_list(value: Column, skip_nulls: bool = False) -> Column:
    """Decode a JSON array of strings, optionally dropping nulls; return null for other values."""
    parsed = from_json(when(value.startswith("["), value), "array<string>")
    if skip_nulls:
        parsed = array_compact(parsed)

    def null_if_any_null(texts: Column) -> Column:
        return when(forall(texts, isnotnull), texts)

    return evaluate_once(transform(parsed, as_text), null_if_any_null)


def _mark_string_literals(text: Column | str) -> Column:
    return regexp_replace(text, _STRING_LITERAL, f'"{_STRING_MARKER}$1')


def _decode_value(value: str) -> str | None:
    if value.startswith('"'):
        return json.loads(value).encode(errors="replace").decode()
    return {"null": None, "-0": "0"}.get(value, value)
