"""Vectorised tokenisation of text blocks into lowercased, hashed tokens."""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# A token is a maximal run of characters from one group of Unicode major categories.
TokenRule = tuple[str, ...]
LETTERS: TokenRule = ("LM",)
WORDS: TokenRule = ("LMN",)
WORDS_AND_SYMBOLS: TokenRule = ("LMN", "PS")

# Maximum number of characters held in arrays at once. Longer tokens are split.
CHUNK_CHARS = 1 << 17

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


@cache
def _unicode_categories() -> np.ndarray:
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter(categories, "S2")


@cache
def _character_tables(rule: TokenRule) -> tuple[np.ndarray, np.ndarray]:
    """Build group and lowercase lookup tables by code point. Non-token characters map to 0."""
    categories = _unicode_categories()
    major_categories = categories.view(np.uint8)[::2]
    groups = np.zeros(len(categories), np.uint8)
    for group_id, group_categories in enumerate(rule, 1):
        groups[np.isin(major_categories, list(group_categories.encode()))] = group_id
    lowercase = np.arange(len(categories), dtype=np.uint32)
    uppercase_codes = np.flatnonzero((categories == b"Lu") | (categories == b"Lt"))
    lowercase[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return groups, lowercase * (groups > 0)


@cache
def _hash_powers() -> tuple[np.ndarray, np.ndarray]:
    """Return the powers of the hash multiplier and of its inverse, modulo 2**64."""
    bases = int(HASH_MULTIPLIER), pow(int(HASH_MULTIPLIER), -1, 1 << 64)
    return tuple(np.cumprod(np.full(CHUNK_CHARS, base, np.uint64)) for base in bases)


class TextChunk(NamedTuple):
    """A span of text aligned to token boundaries. Characters between tokens have code 0."""

    offset: int
    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        powers, inverses = _hash_powers()
        sums = np.add.reduceat(self.codes * powers[: len(self.codes)], self.starts)
        return mix64(sums * inverses[self.starts])


class TextBlock:
    """Concatenated texts, each terminated by a newline. Null texts are treated as empty."""

    def __init__(self, texts: pa.Array):
        self.texts = texts.fill_null("").to_pylist()
        self.offsets = sizes_to_offsets(np.fromiter(map(len, self.texts), np.int64) + 1)

    def owners(self, chunk: TextChunk) -> np.ndarray:
        """Return the index of the source text for each token in ``chunk``."""
        token_offsets = np.searchsorted(chunk.starts, self.offsets - chunk.offset)
        return np.repeat(np.arange(len(self.texts)), np.diff(token_offsets))

    def stretches(self, rule: TokenRule) -> Iterator[TextChunk]:
        """Split the block into one or more tokenised chunks."""
        groups, lowercase = _character_tables(rule)
        joined, offset = "\n".join(self.texts) + "\n", 0
        while offset < len(joined):
            text = joined[offset : offset + CHUNK_CHARS]
            codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
            group = groups.take(codes)
            bounds = np.concatenate(
                [[0], np.flatnonzero(group[1:] != group[:-1]) + 1, [len(text)]]
            )
            if group[-1] and len(bounds) > 2:
                # The last token may be incomplete, so defer it to the next chunk.
                bounds = bounds[:-1]
            is_token = group[bounds[:-1]] > 0
            starts = bounds[:-1][is_token]
            lengths = np.diff(bounds)[is_token]
            yield TextChunk(
                offset, lowercase.take(codes[: bounds[-1]]), starts, lengths
            )
            offset += int(bounds[-1])


@dataclass(frozen=True)
class Tokens:
    """Flattened tokens of multiple texts. Text ``n`` spans ``offsets[n]`` to ``offsets[n + 1]``.

    ``starts`` are relative to the beginning of each token's source text.
    """

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)


def tokenise(texts: pa.Array, rule: TokenRule) -> Tokens:
    """Tokenise a block of texts according to ``rule``."""
    block = TextBlock(texts)
    chunk_tokens = [
        (c.hashes(), c.starts + c.offset, c.lengths) for c in block.stretches(rule)
    ]
    hashes, starts, lengths = map(np.concatenate, zip(*chunk_tokens))
    offsets = np.searchsorted(starts, block.offsets)
    starts -= np.repeat(block.offsets[:-1], np.diff(offsets))
    return Tokens(hashes, starts, lengths, offsets)
