"""Test sequence packing against a greedy reference and check that all token IDs round-trip."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linkscout.llm import queries
from linkscout.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_pieces,
    shortest_pack_first,
)
from linkscout.llm.vocabularies import (
    BYTE_BPE_FILE,
    ID_TYPE,
    ByteBpeVocabulary,
    vocabulary_file,
)
from tests.llm.made_up import (
    documents,
    edge_case_texts,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import (
    make_df,
    in_order,
    collect_as_dict,
    collect_sorted_rows,
    sample_dir,
)

PARTS = [*" \n\t\x1c\x85\xa0\u2003\u3000'é7.", "  ", "'s"]
TEXTS = st.lists(
    st.sampled_from([*PARTS, "the", "<|endoftext|>"]) | st.text(max_size=3)
)
HYPOTHESIS_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=500
)


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpeVocabulary(vocabulary_file(BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(vocabulary_file(BYTE_BPE_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def expected_pieces(rows: list[tuple], encode, capacity: int) -> list[tuple]:
    tokenized_docs = [
        (doc_id, np.array([*encode(text), 0], ID_TYPE)) for doc_id, text in rows
    ]
    return [
        (doc_id, start, ids[start : start + capacity].tobytes(), len(ids))
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), capacity)
    ]


def checked_fill_ratio(packed_df, capacity: int) -> float:
    """Assert that sequences have no gaps or overflow, then return the overall fill ratio."""
    sequences = defaultdict(list)
    for sequence_id, *placement in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append(placement)
    for pieces in sequences.values():
        *starts, end = accumulate((length for _, length in pieces), initial=0)
        assert [offset for offset, _ in pieces] == starts and end <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return (
        sum(length for pieces in sequences.values() for _, length in pieces)
        / capacity
        / len(sequences)
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(TEXTS.map("".join), max_size=4))
def test_token_ids_match_tokenizers_library(vocabulary, ids_of, texts):
    encoded = vocabulary.encode([text.encode() for text in texts])
    assert [list(ids) for ids in encoded] == [ids_of(text) for text in texts]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpeVocabulary(vocabulary_file("word_bpe_49k.json"))


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(1, 16), max_size=80))
def test_histogram_plan_matches_greedy_shortest_pack_first(lengths):
    pack_lengths = []
    for length in sorted(lengths, reverse=True):
        pack_lengths.sort()
        pack_lengths.append(
            length
            + (
                pack_lengths.pop(0)
                if pack_lengths and pack_lengths[0] + length <= 16
                else 0
            )
        )
    patterns = Counter(shortest_pack_first(Counter(lengths), 16)).elements()
    packs = [list(Counter(dict(pattern)).elements()) for pattern in patterns]
    assert sorted(map(sum, packs)) == sorted(pack_lengths)
    assert sorted(sum(packs, [])) == sorted(lengths)


def test_plan_size_is_bounded_for_a_trillion_pieces():
    rng = random.Random(0)
    histogram = {length: rng.randrange(2 * 10**9) for length in range(1, 1025)}
    assert len(shortest_pack_first(histogram, 1024)) <= 3 * 1024


@pytest.mark.side_by_side
def test_edge_case_token_ids_round_trip_through_packing(strained, vocabulary, ids_of):
    rows = [*edge_case_texts(), *[(7, "same short text")] * 40]
    packed_df = pack_pieces(
        chunk_documents(documents(strained, rows), vocabulary, 100, 0), 100
    )
    assert checked_fill_ratio(packed_df, 100) > 0.99
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 100, 9).collect()
    }
    actual = []
    for row in packed_df.collect():
        ids = sequences[row.sequence_id].ids[
            4 * row.offset : 4 * (row.offset + row.length)
        ]
        actual.append((row.doc_id, row.start, ids, row.doc_tokens))
    assert in_order(actual) == in_order(expected_pieces(rows, ids_of, 100))


@pytest.mark.side_by_side
def test_pads_sequence_unless_length_is_power_of_two(spark):
    rows = [(n, 0, n, bytes(4 * n)) for n in (3, 4)]
    packed_df = make_df(
        spark, rows, "sequence_id bigint, offset bigint, length bigint, ids binary"
    )
    padded = collect_as_dict(
        assemble_sequences(packed_df, 6, pad_id=9), "sequence_id", "ids"
    )
    assert padded == {3: np.array([0, 0, 0, 9, 9, 9], ID_TYPE).tobytes(), 4: bytes(16)}


@pytest.mark.side_by_side
def test_packs_sample_corpus_with_high_fill_ratio(spark, ids_of):
    packed_df = queries.packed_pieces(spark, sample_dir("sf0.01"))
    pieces = expected_pieces(sample_rows("documents", "doc_id", "text"), ids_of, 1024)
    assert collect_sorted_rows(
        packed_df, "doc_id", "start", "length", "ids_crc32", "doc_tokens"
    ) == [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids), n_tokens)
        for doc_id, start, ids, n_tokens in pieces
    ]
    assert checked_fill_ratio(packed_df, 1024) > 0.99


@pytest.mark.side_by_side
def test_handles_empty_input_conflicting_columns_and_invalid_lengths(spark):
    assert queries.packing_layout(documents(spark, [])).isEmpty()
    assert (
        checked_fill_ratio(
            pack_pieces(
                with_conflicting_columns(make_df(spark, [(2,)] * 4, "length int")), 4
            ),
            4,
        )
        == 1
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(make_df(spark, [(None,), (0,), (4,), (5,)], "length int"), 4)
