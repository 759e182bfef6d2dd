"""Token counts under a byte-level BPE tokenizer, without running merges for words that are one token.

Being in the vocabulary does not make a string one token: the merges may split it another way. So each vocabulary
string is encoded once, before the job, and those that come out whole are kept as a set. A pre-token in that set counts
as one; only the others are merged.
"""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from footfall.llm.arrays import RaggedArray, prefix_sums
from footfall.llm.frames import broadcast_object, with_text_columns

# First bytes of UTF-8 characters that cannot be whitespace: printable ASCII, and lead bytes except C2 and E1 to E3.
_IS_WORD_START_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 32


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that encode to exactly one token."""
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    return frozenset(
        token for token in vocabulary if len(tokenizer.model.tokenize(token)) == 1
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if model["type"] != "BPE" or model["dropout"] or not is_byte_level:
        raise ValueError(
            "Token counts need a byte-level BPE tokenizer with the standard split and no dropout"
        )
    has_boundary_options = any(
        token[key]
        for token in config["added_tokens"]
        for key in ("lstrip", "rstrip", "single_word")
    )
    if (
        config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or has_boundary_options
    ):
        raise ValueError("Token counts need a tokenizer that takes the text as it is")


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space that precedes a word, which is always a pre-token boundary.

    Return the segments and each text's offset into them.
    """
    text_bytes = RaggedArray.of_bytes(texts)
    spaces = np.flatnonzero(text_bytes.values[:-1] == ord(" "))
    is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
    is_boundary[spaces[_IS_WORD_START_BYTE[text_bytes.values[spaces + 1]]]] = True
    is_boundary[text_bytes.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return RaggedArray(text_bytes.values, boundaries).to_binary().view(
        pa.string()
    ), np.searchsorted(boundaries, text_bytes.offsets)


class TokenCounter:
    """Counts the tokens of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, tokenizer_file: str) -> None:
        config_json = Path(tokenizer_file).read_text(encoding="utf-8")
        config = json.loads(config_json)
        _check_supported(config)
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added_tokens = "|".join(map(re.escape, added_tokens))
        self._tokenizer = Tokenizer.from_str(config_json)
        self._whole = find_single_token_strings(self._tokenizer)
        self._remembered: dict[str, int] = {}

    def _count_words(self, words: list[str]) -> np.ndarray:
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = self._tokenizer.model.tokenize
        single_tokens = self._whole
        cache = self._remembered
        counts = []
        for word in words:
            count = cache.get(word, 0)
            if not count:
                for pre_token, _ in pre_tokenize(word):
                    count += (
                        1 if pre_token in single_tokens else len(tokenize(pre_token))
                    )
                if (
                    len(word) <= _MAX_CACHED_WORD_LENGTH
                    and len(cache) < _MAX_CACHED_WORDS
                ):
                    cache[word] = count
            counts.append(count)
        return np.array(counts, np.int64)

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        words, offsets = _split_before_spaces(texts)
        words = words.dictionary_encode()
        return RaggedArray(
            self._count_words(words.dictionary.to_pylist())[words.indices.to_numpy()],
            offsets,
        ).sums()

    def count(self, texts: pa.Array) -> np.ndarray:
        if not self._added_tokens:
            return self._count_ordinary(texts)
        segments = pc.split_pattern_regex(texts, self._added_tokens)
        num_segments = segments.value_lengths().to_numpy()
        return (
            RaggedArray(
                self._count_ordinary(segments.flatten()), prefix_sums(num_segments)
            ).sums()
            + num_segments
            - 1
        )


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace the ``n_tokens`` column without a shuffle.

    Null and empty texts have zero tokens, long texts are not truncated, and a special token's string counts as one
    token. Only ``text`` is read, so nulls in other columns and duplicate rows pass through. Empty input produces empty
    output. The file is read once on the driver and broadcast; executors need only the ``tokenizers`` package.
    """
    broadcast_counter = broadcast_object(
        docs.sparkSession, TokenCounter(tokenizer_file)
    )
    return with_text_columns(
        docs,
        lambda texts: [pa.array(broadcast_counter.value.count(texts))],
        "n_tokens long",
    )
