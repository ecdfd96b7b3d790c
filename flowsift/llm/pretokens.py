"""Exact tokenisation with a per-worker cache of encoded pre-tokens.

A BPE tokenizer first splits text into pre-tokens and never merges across them. This module splits text into pieces
only at guaranteed pre-token boundaries: before whitespace that follows non-whitespace, and before punctuation that
follows a letter or digit. Most pieces are a single pre-token, and the rest are runs of complete pre-tokens. Cache
misses are encoded by the tokenizer library, so the token ids match those from encoding the full text. SentencePiece
models may merge across punctuation, so their input is split only at spaces.
"""

import os
import string
from abc import ABC, abstractmethod
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from flowsift.errors import require_choice
from flowsift.llm.arrays import (
    ABSENT,
    HashTable,
    offsets,
    batch_slices,
    concat_ranges,
    row_sums,
)
from flowsift.llm.text import WHITE_SPACE, Spans, flatten_bytes

MAX_CACHED_PIECES = 2**21
_IDS_PER_PIECE = 8
_BYTES_PER_CALL = 2**14
_UNSURE, _SOLID, _ALPHANUMERIC = 0, 1, 2
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_PROBE_TEXT = (
    "It's 1234.5,  isn't it?\n\nNo!\r\n\tÉté; ΟΔΟΣ, x=(y+1) \xa0 日本語。 end.\n"
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, defaulting to the TOKENIZER_DIR environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def _endings() -> np.ndarray:
    """Build a lookup table mapping each byte pair to a conservative class for the UTF-8 character ending there."""
    char_classes = np.full((256, 256), _SOLID, np.uint8)
    for character in map(chr, range(0x3001)):
        *prefix, last_byte = character.encode()
        index = (prefix[-1] if prefix else slice(None), last_byte)
        if character.isspace() or character == "\N{MONGOLIAN VOWEL SEPARATOR}":
            char_classes[index] = _UNSURE
        # Latin, Greek and Cyrillic letters are classified consistently across all Unicode versions in use.
        elif character in string.digits or (
            ord(character) < 0x500 and character.lower().isalpha()
        ):
            char_classes[index] = _ALPHANUMERIC
    return char_classes.ravel()


class PieceEncoder(ABC):
    """Tokenizer wrapper that caches the token ids of each piece and clears the cache when it is full."""

    def __init__(
        self,
        definition: bytes,
        vocabulary_size: int,
        special_tokens: list[str],
        capacity: int,
    ):
        self.definition = definition
        self.special_tokens = special_tokens
        self.capacity = capacity
        self.id_type = np.dtype("<u2" if vocabulary_size <= 2**16 else "<u4")
        self._endings = _endings()
        self._cache, self._pool = None, None
        self._n_pieces = self._n_ids = 0

    @abstractmethod
    def cut(self, texts: pa.Array) -> Spans:
        """Split each text into pieces whose concatenated token ids equal those of the full text."""

    @abstractmethod
    def encode_uncut(self, texts: list[str]) -> tuple[list[int], np.ndarray]:
        """Like :meth:`encode`, but call the tokenizer library directly, without splitting or caching."""

    def lengths(
        self, pieces: Spans, keys: np.ndarray, selected: np.ndarray
    ) -> np.ndarray:
        """Return the token count of each ``selected`` piece. ``keys`` holds the fingerprints of all pieces."""
        return (
            self._entries(
                pieces.data,
                pieces.starts[selected],
                pieces.ends[selected],
                keys[selected],
            )
            & 0xFFFFFFFF
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        pieces = self.cut(texts)
        entries = self._entries(
            pieces.data, pieces.starts, pieces.ends, pieces.fingerprints()
        )
        lengths = entries & 0xFFFFFFFF
        return self._pool[concat_ranges(entries >> 32, lengths)], row_sums(
            lengths, pieces.counts
        )

    def _entries(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Return each piece's cache entry, packed as ``pool_offset << 32 | token_count``, encoding any misses."""
        if (
            self._cache is None
            or self._n_pieces + len(keys) > self.capacity
            or self._n_ids > _IDS_PER_PIECE * self.capacity
        ):
            self._cache, self._pool = HashTable(
                max(self.capacity, len(keys)), np.int64
            ), np.empty(0, self.id_type)
            self._n_pieces = self._n_ids = 0
        entries = self._cache.get(keys)
        misses = np.flatnonzero(entries == ABSENT)
        slots = self._cache.claim(keys[misses])
        new_slots, first_idx = np.unique(slots, return_index=True)
        starts, ends = starts[misses[first_idx]], ends[misses[first_idx]]
        for batch in batch_slices(ends - starts, _BYTES_PER_CALL):
            texts = [
                data[start:end].decode()
                for start, end in zip(starts[batch].tolist(), ends[batch].tolist())
            ]
            self._cache.values[new_slots[batch]] = self._add_to_pool(texts)
        entries[misses] = self._cache.values[slots]
        return entries

    def _add_to_pool(self, texts: list[str]) -> np.ndarray:
        ids, lengths = self.encode_uncut(texts)
        bounds = self._n_ids + offsets(lengths)
        if bounds[-1] > len(self._pool):
            self._pool = np.concatenate(
                (self._pool, np.empty(bounds[-1], self.id_type))
            )
        self._pool[bounds[0] : bounds[-1]] = ids
        self._n_pieces, self._n_ids = self._n_pieces + len(texts), int(bounds[-1])
        return bounds[:-1] << 32 | lengths

    def _kinds_before(self, data: bytes, positions: np.ndarray) -> np.ndarray:
        preceding_pairs = np.ndarray(
            len(data) + 1, ">u2", bytes(2) + data, strides=(1,)
        )
        return self._endings[preceding_pairs[positions]]


class _JsonEncoder(PieceEncoder):
    """Encoder backed by a Hugging Face ``tokenizers`` JSON file."""

    def __init__(self, definition: bytes, capacity: int):
        tokenizer = Tokenizer.from_buffer(definition)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        super().__init__(definition, tokenizer.get_vocab_size(), added_tokens, capacity)
        split_rules = dict.fromkeys(
            string.punctuation.encode(), _ALPHANUMERIC
        ) | dict.fromkeys(WHITE_SPACE, _SOLID)
        protected_bytes = "".join(token[1:] for token in added_tokens).encode()
        self._needs = bytes(
            0 if byte in protected_bytes else split_rules.get(byte, 0)
            for byte in range(256)
        )

    def cut(self, texts: pa.Array) -> Spans:
        """Split each text into contiguous pieces that cover it completely."""
        data, bounds = flatten_bytes(texts)
        required_classes = np.frombuffer(data.translate(self._needs), np.uint8)
        is_split = required_classes > 0
        candidates = np.flatnonzero(is_split)
        is_split[candidates] = (
            self._kinds_before(data, candidates) >= required_classes[candidates]
        )
        is_split[bounds[bounds < len(data)]] = True
        splits = np.append(np.flatnonzero(is_split), len(data))
        return Spans(
            data, splits[:-1], splits[1:], np.diff(np.searchsorted(splits, bounds))
        )

    def encode_uncut(self, texts: list[str]) -> tuple[list[int], np.ndarray]:
        encoding = self._library.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        return encoding.ids, np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(texts)
        )

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class _SentencePieceEncoder(PieceEncoder):
    """Encoder backed by a ``sentencepiece`` model."""

    def __init__(self, definition: bytes, capacity: int):
        model = SentencePieceProcessor(model_proto=definition)
        tokens = model.id_to_piece(list(range(len(model))))
        if any(_SPACE_MARK in token.lstrip(_SPACE_MARK) for token in tokens):
            raise ValueError("The tokenizer does not split texts at spaces")
        control_tokens = [
            token for token_id, token in enumerate(tokens) if model.is_control(token_id)
        ]
        super().__init__(definition, len(tokens), control_tokens, capacity)

    def cut(self, texts: pa.Array) -> Spans:
        """Split each text into pieces, dropping the space at each split because the model prepends one to its input."""
        data, bounds = flatten_bytes(texts)
        codes = np.frombuffer(data, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[bounds] = True
        spaces = np.flatnonzero(
            (codes == ord(" ")) & ~is_boundary[:-1] & ~is_boundary[1:]
        )
        splits = spaces[
            (self._kinds_before(data, spaces) >= _SOLID)
            & (codes[spaces - 1] != _SPACE_MARK.encode()[-1])
        ]
        unique_bounds = np.unique(bounds)
        starts = np.sort(np.append(unique_bounds[:-1], splits + 1))
        ends = np.sort(np.append(unique_bounds[1:], splits))
        return Spans(data, starts, ends, np.diff(np.searchsorted(starts, bounds)))

    def encode_uncut(self, texts: list[str]) -> tuple[list[int], np.ndarray]:
        encoded = self._library.encode(texts, num_threads=1)
        return [token_id for ids in encoded for token_id in ids], np.array(
            [len(ids) for ids in encoded], np.int64
        )

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.definition)


def load_encoder(path: str, capacity: int = MAX_CACHED_PIECES) -> PieceEncoder:
    """Load a ``tokenizers`` .json or SentencePiece .model file. Raise ValueError if it merges across pieces."""
    encoder_classes = {".json": _JsonEncoder, ".model": _SentencePieceEncoder}
    file = Path(path)
    require_choice("tokenizer file type", file.suffix, encoder_classes)
    encoder_cls = encoder_classes[file.suffix]
    definition = file.read_bytes()
    probe_encoder = encoder_cls(definition, capacity=1)
    probe_text = _PROBE_TEXT + "".join(
        f"a{token}b  {token} c" for token in probe_encoder.special_tokens
    )
    if (
        probe_encoder.encode(pa.array([probe_text]))[0].tolist()
        != probe_encoder.encode_uncut([probe_text])[0]
    ):
        raise ValueError(
            f"The tokenizer {path} does not split texts at white space and punctuation"
        )
    return encoder_cls(definition, capacity)
