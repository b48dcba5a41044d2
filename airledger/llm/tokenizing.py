"""Pre-tokenization utilities that let a tokenizer encode each distinct pre-token only once."""

import re
import string
from abc import ABC, abstractmethod
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from airledger.llm.batches import (
    WHITE_SPACE,
    TokenizedTexts,
    sizes_to_bounds,
    dictionary_encode_words,
    slice_bytes,
    byte_mask,
    lookup_indices,
    expand_ranges,
    segment_sums,
    text_bytes,
)

_MAX_CACHE_SIZE = 1_000_000

# Printable ASCII, plus the UTF-8 lead bytes that cannot start a whitespace character.
_VISIBLE_LEAD_BYTES = bytes(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x180))))
_LATIN_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")
# A space, plus the last byte of SentencePiece's space marker (U+2581).
_SPACE_END_BYTES = b" " + "\N{LOWER ONE EIGHTH BLOCK}".encode()[-1:]
_PROBE_TEXT = "It's 3.5 km,  or\n\nso: café (no.2)!\tEnd \n x"


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Validate and broadcast a ``tokenizers`` JSON file or a SentencePiece ``.model``.

    The broadcast size is bounded by the vocabulary size.
    """
    file = Path(path)
    definition = (
        file.read_bytes()
        if file.suffix == ".model"
        else file.read_text(encoding="utf-8")
    )
    create_encoder(definition).check_cuts()
    return spark.sparkContext.broadcast(definition)


def create_encoder(definition: str | bytes) -> "Encoder":
    return (JsonEncoder if isinstance(definition, str) else SentencePieceEncoder)(
        definition
    )


class Encoder(ABC):
    """Base tokenizer that encodes pre-tokens independently and concatenates their token IDs."""

    def __init__(self):
        self._forget()

    @abstractmethod
    def pretokens(self, texts: pa.Array) -> TokenizedTexts:
        """Split texts into pre-tokens, at boundaries that no token crosses."""

    def piece_counts(self, pretokens: pa.Array) -> np.ndarray:
        return np.fromiter(map(len, self._encode(pretokens)), np.int64)

    def token_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token IDs and per-text offsets, reusing cached pre-token encodings."""
        if len(self._known) > _MAX_CACHE_SIZE:
            self._forget()
        words = self.pretokens(texts)
        cache_indices = lookup_indices(words.distinct, self._known).copy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        self._remember(words.distinct.take(cache_misses))
        starts = sizes_to_bounds(self._sizes)[cache_indices][words.codes]
        sizes = self._sizes[cache_indices][words.codes]
        return self._ids[expand_ranges(starts, sizes)], sizes_to_bounds(
            segment_sums(sizes, words.bounds)
        )

    def check_cuts(self) -> None:
        ids, _ = self.token_ids(pa.array([_PROBE_TEXT]))
        if ids.tolist() != self._encode_whole(_PROBE_TEXT):
            raise ValueError(
                "This tokenizer does not encode words independently of one another"
            )

    @abstractmethod
    def _encode(self, pretokens: pa.Array) -> Iterator[list[int]]:
        """Yield the token IDs of each pre-token."""

    @abstractmethod
    def _encode_whole(self, text: str) -> list[int]:
        """Encode a text with the underlying library, without splitting it first."""

    def _remember(self, pretokens: pa.Array) -> None:
        encoded = list(self._encode(pretokens))
        self._known = pa.concat_arrays([self._known, pretokens])
        self._ids = np.append(
            self._ids, np.fromiter(chain.from_iterable(encoded), np.uint32)
        )
        self._sizes = np.append(self._sizes, np.fromiter(map(len, encoded), np.int64))

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_binary())
        self._ids, self._sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)


class JsonEncoder(Encoder):
    """Encoder for ``tokenizers`` models that split words from whitespace and punctuation."""

    def __init__(self, definition: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if isinstance(self._tokenizer.model, models.BPE):
            # Disable the BPE cache: pre-tokens are deduplicated, and it leaks on reused workers.
            self._tokenizer.model._resize_cache(0)
        added_tokens = [
            t.content.encode()
            for t in self._tokenizer.get_added_tokens_decoder().values()
        ]
        # The library matches added tokens first, so no split may fall inside or depend on one.
        self._openers = _VISIBLE_LEAD_BYTES.translate(
            None, bytes(token[0] for token in added_tokens)
        )
        self._marks = string.punctuation.encode().translate(
            None, b"".join(added_tokens)
        )
        self._spelling = self._byte_level_spelling(added_tokens)

    def pretokens(self, texts: pa.Array) -> TokenizedTexts:
        """Split texts wherever two adjacent bytes guarantee a token boundary.

        Splits that require Unicode tables are left to the library, which keeps results exact.
        """
        data, bounds = text_bytes(texts)
        is_space = byte_mask(data, WHITE_SPACE)
        is_last_space = is_space[:-1] & byte_mask(data, self._openers)[1:]
        is_last_space[bounds[(bounds > 0) & (bounds < len(data))] - 1] = False
        split_mask = np.zeros(len(data) + 1, bool)
        is_delimiter = byte_mask(data, self._marks + WHITE_SPACE)
        split_mask[1:-1] = byte_mask(data, _ALPHANUMERIC)[:-1] & is_delimiter[1:]
        split_mask[:-2] |= is_last_space
        split_mask[1:-1] |= is_last_space & (
            np.frombuffer(data, np.uint8)[:-1] != ord(" ")
        )
        split_mask[bounds] = True
        offsets = np.flatnonzero(split_mask)
        return dictionary_encode_words(
            slice_bytes(data, offsets), np.searchsorted(offsets, bounds)
        )

    def _byte_level_spelling(self, added_tokens: list[bytes]) -> dict[int, str] | None:
        """Return the byte-level translation table for Latin words, or None if it is not sufficient."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if (
            self._tokenizer.normalizer is not None
            or not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            or any(
                _LATIN_WORD.fullmatch(f"{token.decode()}a") for token in added_tokens
            )
        ):
            return None
        return {
            ord(char): pre_tokenizer.pre_tokenize_str(char)[0][0]
            for char in f" {_LATIN_LETTERS}"
        }

    def _encode(self, pretokens: pa.Array) -> Iterator[list[int]]:
        """Encode pre-tokens, passing plain Latin words directly to the model for a 3x speedup."""
        model = self._tokenizer.model
        for pretoken in pretokens.to_numpy(zero_copy_only=False):
            word = pretoken.decode(errors="replace")
            if self._spelling and _LATIN_WORD.fullmatch(word):
                yield [
                    token.id for token in model.tokenize(word.translate(self._spelling))
                ]
            else:
                yield self._encode_whole(word)

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class SentencePieceEncoder(Encoder):
    """Encoder for SentencePiece models that add a prefix space and preserve all whitespace."""

    def __init__(self, definition: bytes):
        super().__init__()
        self._processor = SentencePieceProcessor(model_proto=definition)

    def pretokens(self, texts: pa.Array) -> TokenizedTexts:
        """Prepend a space to each non-empty text and split before every run of spaces."""
        data, bounds = text_bytes(texts)
        sizes = np.diff(bounds)
        prefixed = np.insert(
            np.frombuffer(data, np.uint8), bounds[:-1][sizes > 0], ord(" ")
        )
        bounds = sizes_to_bounds(sizes + (sizes > 0))
        split_mask = np.zeros(len(prefixed) + 1, bool)
        split_mask[1:-1] = (prefixed[1:] == ord(" ")) & ~byte_mask(
            prefixed.tobytes(), _SPACE_END_BYTES
        )[:-1]
        # Keep a single trailing space with its word; alone it would be encoded as an empty string.
        split_mask[bounds - 1] = False
        split_mask[bounds] = True
        offsets = np.flatnonzero(split_mask)
        return dictionary_encode_words(
            slice_bytes(prefixed, offsets), np.searchsorted(offsets, bounds)
        )

    def _encode(self, pretokens: pa.Array) -> Iterator[list[int]]:
        for pretoken in pretokens.to_numpy(zero_copy_only=False):
            yield self._encode_whole(
                pretoken.removeprefix(b" ").decode(errors="replace")
            )

    def _encode_whole(self, text: str) -> list[int]:
        return self._processor.encode(text)
