"""Test vectorised word hashing against plain Python whitespace tokenization."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from linkscout.llm.words import BATCH_BYTES, HashedWords, split_batches

PARTS = [b"a", b"b", b"\0", b"abcdefgh", "é".encode(), b" ", b"\n", b"\x0b", b"\x1c"]
TEXTS = st.lists(
    st.lists(st.sampled_from(PARTS), max_size=25).map(b"".join), max_size=5
)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(TEXTS, st.integers(1, 4))
def test_window_hashes_match_iff_words_match(texts, width):
    expected = [
        list(zip(*[text.split()[shift:] for shift in range(width)])) for text in texts
    ]
    hashes, counts = HashedWords(texts).windows(width)
    assert list(counts) == [len(windows) for windows in expected]
    windows = sum(expected, [])
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_splits_batches_at_row_boundaries():
    texts = [None, b"x" * (3 * BATCH_BYTES), b"", b"y" * (BATCH_BYTES // 2), b"z"]
    batches = split_batches([pa.record_batch({"text": texts})], "text")
    assert [batch["text"].to_pylist() for batch in batches] == [texts[:2], texts[2:]]
