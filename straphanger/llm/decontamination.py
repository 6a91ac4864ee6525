"""Benchmark decontamination: detect benchmark items in training documents.

For each item length, a window of that many words slides over each document with a stride of one.
The window's SimHash is looked up in a multi-index of Hamming blocks, which is guaranteed to return
every item of that length whose fingerprint is within the radius. Candidates are then verified by
the weighted Jaccard similarity of their shingles.

Shingles are weighted by the character count of their words, since longer words are rarer. The
fraction of a window's weight that occurs anywhere in the benchmark is an upper bound on its
similarity to any item, so windows whose bound is below the threshold are pruned before
fingerprinting. Pruning introduces no false negatives.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from straphanger.llm.frames import unique_column_name, to_valid_utf8
from straphanger.llm.simhash import BITS, hamming_ball, mask_of, segment_bits
from straphanger.llm.tokens import (
    HASH_MULTIPLIER,
    WORDS,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    tokenise,
)
from straphanger.llm.workers import make_blockwise_udf
from straphanger.scratch import materialise

_WINDOW_BATCH_SIZE = 1 << 14
_ITEM_BATCH_SIZE = 1 << 8
_PAIR_BATCH_SIZE = 1 << 20
# Memory overhead of an item's multi-index entries, expressed in characters of item text.
_ITEM_OVERHEAD = 200


@dataclass(frozen=True)
class MatchConfig:
    """Shingle size and thresholds for matching a window to a benchmark item.

    At similarity 0.8, fingerprints differ by 10 bits on average and the default radius gives 97%
    recall. Recall is nearly 100% at 0.9, and exact copies are always found.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 15

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_similarity <= 1:
            raise ValueError(
                "a shingle needs a word, and min_similarity must lie in (0, 1]"
            )
        if not 0 <= self.radius <= BITS:
            raise ValueError(f"radius must be from 0 to {BITS}")


class Shingles:
    """Word shingles for a batch of texts. Text ``n`` spans ``offsets[n]:offsets[n + 1]``."""

    def __init__(self, texts: pa.Array, width: int):
        words = tokenise(texts, WORDS)
        self.counts = np.maximum(words.counts - width + 1, 0)
        self.offsets = sizes_to_offsets(self.counts)
        start_idx = concat_ranges(words.offsets[:-1], self.counts)
        rolling_hashes = words.hashes
        for step in range(1, width):
            rolling_hashes = rolling_hashes[:-1] * HASH_MULTIPLIER + words.hashes[step:]
        char_offsets = sizes_to_offsets(words.lengths)
        self.hashes = mix64(rolling_hashes[start_idx])
        self.weights = (char_offsets[width:] - char_offsets[:-width])[start_idx].astype(
            np.int32
        )
        self.starts = words.starts[start_idx].astype(np.int32)
        self.ends = (words.starts + words.lengths)[width - 1 :][start_idx].astype(
            np.int32
        )

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute each window's weighted SimHash using prefix sums over the covered shingles."""
        base = starts.min()
        span = ends.max() - starts.min() + 1
        deltas = np.bincount(starts - base, minlength=span) - np.bincount(
            ends - base, minlength=span
        )
        covered = np.flatnonzero(np.cumsum(deltas)) + base
        bits = (
            np.unpackbits(self.hashes[covered].view(np.uint8))
            .reshape(-1, BITS)
            .view(np.int8)
        )
        vote_sums = np.zeros((len(covered) + 1, BITS), np.int32)
        np.cumsum(
            (2 * bits - 1) * self.weights[covered, None], axis=0, out=vote_sums[1:]
        )
        start_idx = np.searchsorted(covered, starts)
        return np.packbits(
            vote_sums[start_idx + ends - starts] - vote_sums[start_idx] > 0
        ).view(np.uint64)

    def bag(self, start: int, end: int) -> Counter:
        """Return the total weight of each distinct shingle in a window."""
        weights = Counter()
        for key, weight in zip(
            self.hashes[start:end].tolist(), self.weights[start:end].tolist()
        ):
            weights[key] += weight
        return weights


def _jaccard_similarity(left: Counter, right: Counter) -> float:
    intersection = (left & right).total()
    return intersection / (left.total() + right.total() - intersection)


class HammingIndex:
    """Multi-index that finds the fingerprints in a query's group within a Hamming radius.

    Fingerprints are split into more than ``radius / 2`` blocks, so by the pigeonhole principle any
    match has a block that differs by at most one bit. Each fingerprint is indexed by its blocks
    and all their single-bit flips.
    """

    def __init__(self, fingerprints: np.ndarray, groups: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._groups = groups
        self._radius = radius
        self._tables = []
        for bits in segment_bits(radius // 2 + 1):
            mask = np.uint64(mask_of(bits))
            ball = np.array(hamming_ball(bits, 1), np.uint64)
            keys = (self._keys(fingerprints, groups, mask)[:, None] ^ ball).ravel()
            order = np.argsort(keys)
            self._tables.append(
                (mask, keys[order], (order // len(ball)).astype(np.int32))
            )
        self._queries_at_once = max(
            _PAIR_BATCH_SIZE // np.bincount(groups).max(initial=1), 1
        )

    @staticmethod
    def _keys(
        fingerprints: np.ndarray, groups: np.ndarray, mask: np.uint64
    ) -> np.ndarray:
        return (fingerprints & mask) ^ mix64(groups.astype(np.uint64))

    def near(self, fingerprints: np.ndarray, groups: np.ndarray) -> list[list[int]]:
        """Return every ``[distance, query, entry]`` match within the radius, closest first."""
        matches = [np.empty((0, 3), np.int64)]
        for offset in range(0, len(fingerprints), self._queries_at_once):
            batch = np.arange(
                offset, min(offset + self._queries_at_once, len(fingerprints))
            )
            for mask, keys, postings in self._tables:
                query_keys = self._keys(fingerprints[batch], groups[batch], mask)
                starts = np.searchsorted(keys, query_keys)
                sizes = np.searchsorted(keys, query_keys, "right") - starts
                queries = np.repeat(batch, sizes)
                entries = postings[concat_ranges(starts, sizes)]
                distances = np.bitwise_count(
                    fingerprints[queries] ^ self._fingerprints[entries]
                )
                is_match = (distances <= self._radius) & (
                    groups[queries] == self._groups[entries]
                )
                matches.append(
                    np.column_stack(
                        [distances[is_match], queries[is_match], entries[is_match]]
                    )
                )
        return np.unique(np.concatenate(matches), axis=0).tolist()


class ItemIndex:
    """Search index over one block of benchmark items."""

    def __init__(self, items: list[tuple], rule: MatchConfig):
        self._rule = rule
        self._ids = [item_id for item_id, _ in items]
        texts = pa.array([text for _, text in items], pa.string())
        self._items = Shingles(texts, rule.shingle_words)
        offsets = self._items.offsets
        counts = self._items.counts
        self._sizes = np.unique(counts[counts > 0])

        fingerprints = np.zeros(len(items), np.uint64)
        for batch_start in range(0, len(items), _ITEM_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _ITEM_BATCH_SIZE)
            fingerprints[batch] = self._items.fingerprints(
                offsets[:-1][batch], offsets[1:][batch]
            )
        self._index = HammingIndex(fingerprints, counts, rule.radius)

        # Bloom-style filter on the leading hash bits: false positives, but no false negatives.
        slot_bits = max(len(self._items.hashes).bit_length() + 3, 20)
        self._slot_shift = np.uint64(BITS - slot_bits)
        self._occurs = np.zeros(1 << slot_bits, bool)
        self._occurs[self._items.hashes >> self._slot_shift] = True

    def _windows(self, shingles: Shingles) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (text, start, end, item size) for windows that may meet the threshold."""
        in_benchmark = self._occurs.take(
            (shingles.hashes >> self._slot_shift).view(np.int64)
        )
        # A window's surplus is its weight found in the benchmark minus the minimum weight required.
        scaled_threshold = int(self._rule.min_similarity * 1024)
        surplus = sizes_to_offsets(
            shingles.weights * (in_benchmark * 1024 - scaled_threshold)
        )
        suffix_max = np.maximum.accumulate(surplus[::-1])[::-1]
        text_ends = np.repeat(shingles.offsets[1:], shingles.counts)
        min_ends = np.minimum(np.arange(len(text_ends)) + self._sizes[0], text_ends)
        candidate_starts = np.flatnonzero(suffix_max[min_ends] >= surplus[:-1])

        batch_size = max(_WINDOW_BATCH_SIZE // len(self._sizes), 1)
        for batch_start in range(0, len(candidate_starts), batch_size):
            starts = candidate_starts[batch_start : batch_start + batch_size, None]
            text_indices = np.searchsorted(shingles.offsets, starts, "right") - 1
            ends = np.minimum(starts + self._sizes, text_ends[starts])
            is_valid = (ends - starts == self._sizes) | (
                starts == shingles.offsets[text_indices]
            )
            rows, cols = np.nonzero(is_valid & (surplus[ends] >= surplus[starts]))
            if len(rows):
                yield text_indices[rows, 0], starts[rows, 0], ends[
                    rows, cols
                ], self._sizes[cols]

    def find(self, texts: pa.Array) -> list[list[tuple]]:
        """Return, per text, the item ID, start, end and similarity of each item's best match."""
        leaks = [[] for _ in range(len(texts))]
        if not len(self._sizes):
            return leaks
        shingles = Shingles(texts, self._rule.shingle_words)
        best_matches = {}
        for text_indices, starts, ends, sizes in self._windows(shingles):
            for _, window, item_idx in self._index.near(
                shingles.fingerprints(starts, ends), sizes
            ):
                pair = (text_indices[window], item_idx)
                start = starts[window]
                end = ends[window]
                current_best = best_matches.get(
                    pair, (self._rule.min_similarity, -np.inf)
                )
                if (1.0, -start) > current_best:
                    item_bag = self._items.bag(
                        *self._items.offsets[item_idx : item_idx + 2]
                    )
                    candidate = (
                        _jaccard_similarity(shingles.bag(start, end), item_bag),
                        -start,
                        end,
                    )
                    if candidate > current_best:
                        best_matches[pair] = candidate
        for (text_idx, item_idx), (similarity, neg_start, end) in best_matches.items():
            span = int(shingles.starts[-neg_start]), int(shingles.ends[end - 1])
            leaks[text_idx].append((self._ids[item_idx], *span, similarity))
        return leaks


def _iter_item_blocks(items_df: DataFrame, block_chars: int) -> Iterator[list[tuple]]:
    """Yield one or more item blocks, each within ``block_chars`` unless one item exceeds it."""
    block, block_size = [], 0
    for item_id, text in items_df.toLocalIterator():
        item_size = len(text) + _ITEM_OVERHEAD
        if block and block_size + item_size > block_chars:
            yield block
            block, block_size = [], 0
        block.append((item_id, text))
        block_size += item_size
    yield block


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: MatchConfig = MatchConfig(),
    text_column: str = "text",
    leaks_column: str = "leaks",
    block_chars: int = 16 << 20,
) -> DataFrame:
    """Add a column listing the benchmark items (``item_id``, ``text``) found anywhere in each text.

    Each leak has the ``item_id`` and the ``start``, ``end`` and ``similarity`` of its best window,
    with ties going to the earliest. Leaks are sorted by item ID. Words are case-insensitive runs
    of letters and digits. A text shorter than an item is compared in full. Texts and items that
    are null or shorter than a shingle never match, and items are deduplicated.

    The documents are not shuffled. The index is broadcast and takes about 12 bytes per character,
    for up to ``block_chars`` characters. Larger benchmarks need one pass per block.
    """
    spark = docs_df.sparkSession
    items_df = benchmark_df.select(
        "item_id", to_valid_utf8("text").alias("text")
    ).dropna(subset="text")
    fields = f"item_id {items_df.dtypes[0][1]}, start int, end int, similarity double"
    return_type = f"array<struct<{fields}>>"
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def build_search_expr(block: list[tuple]) -> Column:
        broadcast_index = spark.sparkContext.broadcast(ItemIndex(block, rule))

        def find(texts: pa.Array) -> pa.Array:
            return pa.array(broadcast_index.value.find(texts), arrow_type)

        return make_blockwise_udf(spark, find, return_type)(to_valid_utf8(text_column))

    search_exprs = map(
        build_search_expr, _iter_item_blocks(items_df.distinct(), block_chars)
    )
    docs_df = docs_df.withColumn(leaks_column, next(search_exprs))
    for search_expr in search_exprs:
        # Materialise between passes so that workers never hold two blocks at once.
        docs_df = materialise(docs_df).withColumn(
            leaks_column, F.concat(leaks_column, search_expr)
        )
    return docs_df.withColumn(leaks_column, F.sort_array(leaks_column))


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: MatchConfig = MatchConfig(),
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` detects a leak, preserving all input columns."""
    leaks_column = unique_column_name(docs_df, "leaks")
    annotated_df = find_leaks(docs_df, benchmark_df, rule, text_column, leaks_column)
    return annotated_df.where(F.size(leaks_column) == 0).drop(leaks_column)
