"""Public tokenizer vocabularies, read once on the driver and shipped to tasks with the job.

No token crosses the start of a word, so each batch of texts is split at word starts and each
distinct word is tokenised once. This produces the same ids as the libraries, several times faster.
"""

from __future__ import annotations

import json
import os
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from linkscout.llm.words import offsets

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"

# Token ids are little-endian unsigned 32-bit integers.
ID_TYPE, ID_BYTES = "<u4", 4
_ID_LIST_TYPE = pa.list_(pa.uint32())

# The regex that byte-level BPE uses to split text before applying merges.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible lead bytes of UTF-8 whitespace. A space followed by any other byte starts a word.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

# A short word of one- and two-byte characters, whose classes are stable across Unicode versions.
_PLAIN_WORD = r"^ [\x21-\x7f\xc3-\xdf][\x00-\xdf]{0,62}$"

# Each task caches the first short words it encounters, which include all the frequent ones.
_KNOWN_WORDS, _KNOWN_WORD_BYTES = 200_000, 32


def vocabulary_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Vocabulary(ABC):
    """Holds the raw bytes of a vocabulary file, which each task parses lazily."""

    def __init__(self, path: str):
        self._content = Path(path).read_bytes()
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], _ID_LIST_TYPE)

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Encode each UTF-8 text to token ids, without truncating or adding special tokens."""
        texts = [text.decode(errors="replace").encode() for text in texts]
        joined = b"".join(texts)
        text_bounds = offsets([len(text) for text in texts])
        data = np.frombuffer(joined, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == 32)
        is_boundary[spaces] = np.isin(
            data[spaces + 1], _WHITESPACE_LEAD_BYTES, invert=True
        )
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = [None, pa.py_buffer(word_bounds), pa.py_buffer(joined)]
        ids = self._look_up(
            pa.Array.from_buffers(pa.binary(), len(word_bounds) - 1, buffers)
        )
        id_bounds = ids.offsets.to_numpy()[np.searchsorted(word_bounds, text_bounds)]
        return np.split(ids.values.to_numpy().astype(ID_TYPE, copy=False), id_bounds)[
            1:-1
        ]

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        cache_size = len(self._known)
        dict_encoded = pa.concat_arrays([self._known, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(dict_encoded.dictionary[cache_size:])]
        )
        if cache_size < _KNOWN_WORDS:
            is_short = pc.less_equal(
                pc.binary_length(dict_encoded.dictionary), _KNOWN_WORD_BYTES
            )
            self._known, self._known_ids = dict_encoded.dictionary.filter(
                is_short
            ), ids.filter(is_short)
        return ids.take(dict_encoded.indices[cache_size:])

    @abstractmethod
    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. A word has a leading space unless it starts a text."""


class SentencePieceVocabulary(Vocabulary):
    """A SentencePiece model with byte fallback for out-of-vocabulary characters."""

    @cached_property
    def is_byte(self) -> np.ndarray:
        """Boolean mask of the byte-fallback tokens, indexed by token id."""
        return np.array(self._model.is_byte(list(range(len(self._model)))))

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._content)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        stripped_words = [word.removeprefix(b" ") for word in words.to_pylist()]
        return pa.array(
            self._model.encode(stripped_words, num_threads=1), _ID_LIST_TYPE
        )


class ByteBpeVocabulary(Vocabulary):
    """A byte-level BPE vocabulary in the ``tokenizers`` format, with ids in merge order.

    Plain words are encoded in a single ``tiktoken`` call using the same merge ranks.
    """

    def __init__(self, path: str):
        super().__init__(path)
        config = json.loads(self._content)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if config["normalizer"] or not is_plain or pre_tokenizer["add_prefix_space"]:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        self._added = [token["content"].encode() for token in config["added_tokens"]]

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Encode texts, mapping literal special tokens to their own ids as ``tokenizers`` does."""
        return [
            (
                self._encode_alone(text)
                if any(token in text for token in self._added)
                else ids
            )
            for text, ids in zip(texts, super().encode(texts))
        ]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_words = words.filter(is_plain)
        fallback_words = words.filter(~is_plain)
        word_bounds = offsets(pc.binary_length(plain_words).to_numpy())
        joined = plain_words.buffers()[2][: word_bounds[-1]].to_pybytes().decode()
        plain_ids = self._merger.encode_to_numpy(joined, disallowed_special=())
        id_bounds = np.searchsorted(offsets(self._token_bytes[plain_ids]), word_bounds)
        fallback_ids = pa.array(
            [self._encode_alone(word) for word in fallback_words.to_pylist()],
            _ID_LIST_TYPE,
        )
        ids = pa.concat_arrays(
            [pa.ListArray.from_arrays(id_bounds, plain_ids), fallback_ids]
        )
        positions = np.where(
            is_plain, is_plain.cumsum(), len(plain_words) + (~is_plain).cumsum()
        )
        return ids.take(positions - 1)

    def _encode_alone(self, text: bytes) -> np.ndarray:
        encoded = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return np.array(encoded.ids, ID_TYPE)

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_buffer(self._content)

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        # The file stores printable bytes as themselves and maps the rest to code points from 256 up.
        remapped_bytes = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(remapped_bytes, 256))
        tokens = self._tokenizer.get_vocab().items()
        return {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in tokens
        }

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return np.array(
            [len(token) for token in sorted(self._ranks, key=self._ranks.get)]
        )

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        ranks = self._ranks
        return tiktoken.Encoding(
            "pairs",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
