"""Encode and decode batches of texts within a task, matching the output of the ``tokenizers`` library.

Each text's token ids are packed into bytes as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
import re
import string
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fareline.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    to_byte_buffer,
)
from fareline.llm.words import TokenizedTexts

TOKEN_DTYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "word_bpe_49k.json"

_LETTER_CODE_POINT_LIMIT = 0x500
_MAX_PLAIN_WORD_LENGTH = 64


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file as text. Defaults to ``DEFAULT_TOKENIZER`` in the ``$TOKENIZER_DIR`` directory."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER
    ).read_text(encoding="utf-8")


def unpack_token_ids(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack encoded texts into a flat array of token ids and row offsets."""
    data, offsets = to_byte_buffer(encoded)
    return data.view(TOKEN_DTYPE), offsets // TOKEN_DTYPE.itemsize


class Codec:
    """A tokenizer without truncation, padding or added special tokens.

    If the tokenizer encodes words independently, each distinct word in a batch is encoded once, and the merges for
    plain words are vectorized with NumPy. All other words and tokenizers fall back to the library.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        id_to_token = {token_id: token for token, token_id in vocabulary.items()}
        self.tokens = pa.array(
            [id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        )
        config = json.loads(tokenizer_json)
        self._merger = (
            _BpeMerger(self._tokenizer, config["model"])
            if _supports_per_word_encoding(self._tokenizer, config)
            else None
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids. Null texts produce no tokens."""
        if not self._merger:
            return self._by_library(texts.fill_null(""))
        words = TokenizedTexts(texts)
        return _concat_parts(
            self._encode_words(words.vocabulary).take(words.codes), words.bounds
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each row of token ids to text, keeping special tokens. Nulls are treated as empty."""
        ids, offsets = unpack_token_ids(encoded)
        if self._tokenizer.decoder is None and ids.max(initial=0) < len(self.tokens):
            return pc.binary_join(to_list_array(self.tokens.take(ids), offsets), " ")
        rows = to_list_array(ids, offsets).to_pylist()
        return pa.array(
            [self._tokenizer.decode(row, skip_special_tokens=False) for row in rows],
            pa.string(),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word as a letters-only prefix, possibly empty, followed by a suffix.

        Most suffixes are the same few punctuation marks.
        """
        stems = pc.ascii_rtrim(words, string.punctuation)
        stem_bytes = pc.binary_length(stems).to_numpy()
        only_letters = (
            pc.binary_length(pc.utf8_ltrim(stems, self._merger.letters)).to_numpy() == 0
        )
        data, offsets = to_byte_buffer(words)
        part_offsets = np.repeat(offsets, 2)[:-1]
        part_offsets[1::2] += stem_bytes * (
            only_letters & (stem_bytes <= _MAX_PLAIN_WORD_LENGTH)
        )
        parts = to_binary_array(data, part_offsets).view(pa.string())
        prefixes, suffixes = (
            parts.take(np.arange(start, len(parts), 2)).dictionary_encode()
            for start in range(2)
        )
        return pc.binary_join_element_wise(
            self._merger.encode(prefixes.dictionary).take(prefixes.indices),
            self._by_library(suffixes.dictionary).take(suffixes.indices),
            b"",
        )

    def _by_library(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(encoding.ids, TOKEN_DTYPE).tobytes() for encoding in encodings],
            pa.binary(),
        )


def _concat_parts(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    data, part_offsets = to_byte_buffer(parts)
    return to_binary_array(data, part_offsets[offsets])


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalize and pre-tokenize text into the pieces that BPE merges are applied to."""
    normalized = (
        tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    )
    return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)]


def _supports_per_word_encoding(tokenizer: Tokenizer, config: dict) -> bool:
    """Check that the tokenizer is plain BPE, drops whitespace and never merges letters with trailing punctuation."""
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    return (
        model.get("type") == "BPE"
        and tokenizer.pre_tokenizer is not None
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            re.search(r"\s|^\w*\W*$", token["content"])
            for token in config["added_tokens"]
        )
        and all(
            _pre_tokenize(tokenizer, f"{space}a{space}b{space}") == ["a", "b"]
            for space in string.whitespace
        )
        and all(
            _pre_tokenize(tokenizer, f"a{punct}")
            == ["a", *_pre_tokenize(tokenizer, punct)]
            for punct in string.punctuation
        )
    )


class _BpeMerger:
    """Vectorized BPE for words made of Latin, Greek and Cyrillic ``letters``.

    Each letter is pre-tokenized individually to find its initial symbols.
    """

    def __init__(self, tokenizer: Tokenizer, model: dict) -> None:
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        self._results = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self._spellings = np.full((_LETTER_CODE_POINT_LIMIT, 2), -1, np.int32)
        self._at_word_end = np.zeros(max(vocab.values()) + 1, np.int32)
        self.letters = ""
        for letter in filter(str.isalpha, map(chr, range(_LETTER_CODE_POINT_LIMIT))):
            symbols = "".join(_pre_tokenize(tokenizer, letter))
            is_word_char = _pre_tokenize(tokenizer, f"{letter}a{letter}") == [
                f"{symbols}a{symbols}"
            ]
            in_vocab = all(
                symbol in vocab and symbol + suffix in vocab for symbol in symbols
            )
            if is_word_char and in_vocab and len(symbols) in (1, 2):
                self.letters += letter
                self._spellings[ord(letter), : len(symbols)] = [
                    vocab[symbol] for symbol in symbols
                ]
                self._at_word_end[vocab[symbols[-1]]] = vocab[symbols[-1] + suffix]

    def encode(self, words: pa.Array) -> pa.Array:
        """Encode words as packed token ids, batching words of equal length into a matrix.

        Each step applies the highest-priority merge in every row and moves that row to the next shorter matrix.
        """
        symbols, offsets = self._spelled(words)
        lengths = np.diff(offsets)
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        max_length = int(lengths.max(initial=1))
        token_ids = np.full(len(symbols), -1, np.int32)
        starts = offsets[:0]
        rows = np.empty((0, max_length), np.int32)
        row_ranks = np.empty((0, max_length), np.uint32)
        for length in range(max_length, 0, -1):
            indices = offsets[:-1][lengths == length, None] + np.arange(length)
            starts = np.concatenate((starts, indices[:, 0]))
            rows = np.vstack((rows, symbols[indices]))
            row_ranks = np.vstack((row_ranks, ranks[indices]))
            row_ranks[:, -1] = len(self._results)
            merge_pos = row_ranks.argmin(axis=1)
            best_ranks = row_ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = best_ranks < len(self._results)
            token_ids[starts[~can_merge, None] + np.arange(length)] = rows[~can_merge]

            keep_mask = can_merge[:, None] & (np.arange(length) != merge_pos[:, None])
            starts = starts[can_merge]
            merge_pos = merge_pos[can_merge]
            merged = self._results[best_ranks[can_merge]]
            rows = rows[keep_mask]
            row_ranks = row_ranks[keep_mask]
            # Pairs that cross a row boundary get a rank here, but the next iteration overwrites it.
            merge_pos += np.arange(len(merge_pos)) * (length - 1)
            rows[merge_pos] = merged
            row_ranks[merge_pos] = self._ranks(
                merged, rows.take(merge_pos + 1, mode="wrap")
            )
            row_ranks[merge_pos - 1] = self._ranks(rows[merge_pos - 1], merged)
            rows = rows.reshape(len(merge_pos), length - 1)
            row_ranks = row_ranks.reshape(len(merge_pos), length - 1)
        return to_binary_array(
            token_ids[token_ids >= 0].astype(TOKEN_DTYPE),
            lengths_to_offsets(token_ids >= 0)[offsets],
        )

    def _spelled(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        code_points = np.frombuffer(
            to_byte_buffer(words)[0].tobytes().decode().encode("utf-16-le"), "<u2"
        )
        letter_symbols = self._spellings.take(code_points, axis=0)
        symbols = letter_symbols[letter_symbols >= 0]
        offsets = lengths_to_offsets(1 + (letter_symbols[:, 1] >= 0))[
            lengths_to_offsets(pc.utf8_length(words).to_numpy())
        ]
        last_indices = offsets[1:][np.diff(offsets) > 0] - 1
        symbols[last_indices] = self._at_word_end[symbols[last_indices]]
        return symbols, offsets

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or a sentinel above all ranks if the pair has no merge rule."""
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.uint32
        )
