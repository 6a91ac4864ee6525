"""Passage-level deduplication by hashing sliding windows of sentences.

Every span of a few consecutive sentences is hashed. Spans are grouped by digest across the corpus,
and every occurrence after the first is removed. Duplicates within a batch are flagged before the
shuffle to limit skew: even a passage found in a third of all documents sends only one row per
batch to the partition for its digest.

A passage with very long sentences may contain no complete sentence span. A word span is used as a
fallback, with a content-defined position so that every copy of the passage selects the same span.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import accumulate, groupby, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from straphanger.llm.frames import (
    with_lookup_value,
    row_key,
    unique_column_name,
    text_hash,
    to_valid_utf8,
)
from straphanger.llm.workers import ship_package
from straphanger.scratch import materialise

# A sentence ends at a newline, a CJK terminator, or terminal punctuation followed by whitespace.
_SENTENCE_END = re.compile(
    r"""[.!?…。！？\n](?:(?<=[。！？\n])\s*|["'”’»)\]]{0,4}\s+)"""
)

_RANGES_TYPE = "array<struct<start int, end int>>"
_ARROW_RANGES_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def sentence_bounds(text: str) -> list[int]:
    """Return sentence start offsets and the end offset. Sentences include trailing whitespace."""
    bounds = [len(text) - len(text.lstrip())]
    bounds += [match.end() for match in _SENTENCE_END.finditer(text, bounds[0])]
    return bounds if bounds[-1] == len(text) else [*bounds, len(text)]


@cache
def _words_pattern(count: int) -> re.Pattern:
    return re.compile(rf"(?:\S+\s+){{{count}}}")


def _word_offsets(
    text: str, bounds: list[int], cum_words: list[int], word_indices: set[int]
) -> dict:
    """Map word indices to offsets. ``cum_words`` counts the words before each sentence boundary."""
    offsets, cursor, offset = {}, 0, 0
    for word_idx in sorted(word_indices):
        sentence_idx = bisect_right(cum_words, word_idx) - 1
        if cum_words[sentence_idx] >= cursor:
            cursor = cum_words[sentence_idx]
            offset = bounds[sentence_idx]
        cursor, offset = (
            word_idx,
            _words_pattern(word_idx - cursor).match(text, offset).end(),
        )
        offsets[word_idx] = offset
    return offsets


@dataclass(frozen=True)
class SpanConfig:
    """Length thresholds for treating a repeated span as a duplicate.

    A span normally has ``sentences`` sentences. Short sentences repeat by chance, so the span is
    extended until it has ``min_words`` words. Long ones do not, so it can end early once it has
    ``ample_words``. Every passage of ``passage_words`` words contains a span, falling back to
    ``ample_words`` consecutive words regardless of sentence boundaries.
    """

    sentences: int = 3
    min_words: int = 15
    ample_words: int = 35
    passage_words: int = 51

    def __post_init__(self):
        if min(self.sentences, self.min_words, self.ample_words) < 1:
            raise ValueError("a span needs at least one sentence and one word")
        if self.passage_words < self.ample_words:
            raise ValueError("passage_words must be at least ample_words")

    def _runs(self, cum_words: list[int]) -> list[tuple[int, int]]:
        """Return the shortest span starting at each sentence and the shortest ending at each."""
        runs = set()
        num_sentences = self.sentences
        min_words = self.min_words
        ample_words = self.ample_words
        for i, word_idx in enumerate(cum_words):
            end = max(i + num_sentences, bisect_left(cum_words, word_idx + min_words))
            runs.add((i, min(end, bisect_left(cum_words, word_idx + ample_words))))
            start = min(
                i - num_sentences, bisect_right(cum_words, word_idx - min_words) - 1
            )
            runs.add(
                (max(start, bisect_right(cum_words, word_idx - ample_words) - 1), i)
            )
        return sorted(
            (start, end) for start, end in runs if start >= 0 and end < len(cum_words)
        )

    def _gaps(
        self, cum_words: list[int], runs: list[tuple[int, int]]
    ) -> Iterator[range]:
        """Yield start ranges of passages that lack a full sentence span with one-word margins."""
        cursor, max_offset = 0, self.passage_words - 1
        for first, stop in sorted(
            [(cum_words[end] - max_offset, cum_words[start]) for start, end in runs]
        ):
            if first < stop and cursor < stop:
                if cursor < first:
                    yield range(cursor, first)
                cursor = stop
        if cursor < cum_words[-1] - max_offset:
            yield range(cursor, cum_words[-1] - max_offset)

    def _anchors(self, words: list[bytes], gap: range) -> Iterator[int]:
        """Yield the index of each gap passage's lowest-hash word where a span fits (winnowing)."""
        max_shift = self.passage_words - self.ample_words
        min_idx = -1
        hashes = list(map(crc32, words[gap.start : gap.stop + max_shift]))
        for i, incoming_hash in enumerate(hashes[max_shift:]):
            if min_idx < i:
                min_idx = hashes.index(min(hashes[i : i + max_shift + 1]), i)
                yield gap.start + min_idx
            elif incoming_hash < hashes[min_idx]:
                min_idx = i + max_shift
                yield gap.start + min_idx

    def _phrases(self, text: str) -> Iterator[tuple[int, int, list[bytes]]]:
        """Yield each span's start and end offsets with its normalised sentences or words."""
        bounds = sentence_bounds(text)
        normalised = [
            " ".join(text[a:b].lower().split()).encode() for a, b in pairwise(bounds)
        ]
        cum_words = [
            0,
            *accumulate(sentence.count(b" ") + 1 for sentence in normalised),
        ]
        runs = self._runs(cum_words)
        for start, end in runs:
            yield bounds[start], bounds[end], normalised[start:end]
        if gaps := list(self._gaps(cum_words, runs)):
            words = b" ".join(normalised).split(b" ")
            span_len = self.ample_words
            starts = {start for gap in gaps for start in self._anchors(words, gap)}
            offsets = _word_offsets(
                text, bounds, cum_words, starts | {i + span_len for i in starts}
            )
            for start in starts:
                yield offsets[start], offsets[start + span_len], words[
                    start : start + span_len
                ]

    def spans(self, text: str) -> tuple[bytes, np.ndarray]:
        """Return the concatenated 16-byte span digests and each span's start and end offsets."""
        # Key by offsets so a word span that coincides with a sentence span is not a duplicate.
        digests = {
            (a, b): xxh3_128_digest(b" ".join(parts))
            for a, b, parts in self._phrases(text)
        }
        offsets = sorted(digests)
        return b"".join(map(digests.get, offsets)), np.array(offsets, np.int32).reshape(
            -1, 2
        )


def _extract_batch_spans(batch: pa.RecordBatch, config: SpanConfig) -> pa.RecordBatch:
    """Extract spans from a batch's distinct rows. ``is_repeat`` flags duplicates in the batch."""
    keys = list(zip(batch["id"].to_pylist(), batch["text_hash"].to_pylist()))
    order = pc.sort_indices(
        batch, [("id", "ascending"), ("text_hash", "ascending")]
    ).to_pylist()
    row_indices = [next(group) for _, group in groupby(order, keys.__getitem__)]
    digests, offsets = zip(
        *(config.spans(batch["text"][i].as_py() or "") for i in row_indices)
    )
    doc_keys = batch.select(["id", "text_hash"]).take(
        np.repeat(row_indices, list(map(len, offsets)))
    )

    buffers = [None, pa.py_buffer(b"".join(digests))]
    digests = pa.Array.from_buffers(pa.binary(16), len(doc_keys), buffers).cast(
        pa.binary()
    )
    # Dictionary indices follow first appearance, so a duplicate never raises the running maximum.
    running_max = np.maximum.accumulate(digests.dictionary_encode().indices.to_numpy())
    starts, ends = np.concatenate(offsets).T
    span_columns = [digests, starts, ends, np.diff(running_max, prepend=-1) == 0]
    names = ["id", "text_hash", "digest", "start", "end", "is_repeat"]
    return pa.record_batch([*doc_keys.columns, *span_columns], names=names)


def find_repeated_spans(
    docs: DataFrame,
    config: SpanConfig = SpanConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``id``, ``text_hash``, ``start`` and ``end`` of span occurrences after the first."""

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_extract_batch_spans(batch, config) for batch in batches)

    ship_package(docs.sparkSession)
    df = docs.select(
        F.col(id_column).alias("id"),
        text_hash(text_column).alias("text_hash"),
        to_valid_utf8(text_column).alias("text"),
    )
    span_schema = "text_hash long, digest binary, start int, end int, is_repeat boolean"
    spans = df.mapInArrow(hash_spans, f"id {df.dtypes[0][1]}, {span_schema}")

    # Known duplicates need no further comparison, so salt them by document to avoid skew.
    salt = F.when(F.col("is_repeat"), F.hash("id", "text_hash"))
    sort_keys = F.asc_nulls_last("id"), "text_hash", "start"
    rank = F.rank().over(Window.partitionBy("digest", salt).orderBy(*sort_keys))
    duplicates = spans.withColumn("rank", rank).filter(
        F.col("is_repeat") | (F.col("rank") > 1)
    )
    return duplicates.select("id", "text_hash", "start", "end")


def _cut(text: str, spans: list[dict]) -> tuple[str, list[tuple[int, int]]]:
    """Remove ``spans`` (sorted by start) and return the remaining text and the merged ranges."""
    bounds = []
    for span in spans:
        if bounds and span["start"] <= bounds[-1]:
            bounds[-1] = max(bounds[-1], span["end"])
        else:
            bounds += span["start"], span["end"]
    keep_ranges = zip([0, *bounds[1::2]], [*bounds[::2], len(text)])
    return "".join(text[start:end] for start, end in keep_ranges), list(
        zip(bounds[::2], bounds[1::2])
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = [
        _cut(t.as_py(), s.as_py()) if s.is_valid else (None, [])
        for t, s in zip(texts, spans)
    ]
    return pa.array(
        results, pa.struct({"text": pa.string(), "removed": _ARROW_RANGES_TYPE})
    )


def remove_repeated_spans(
    docs: DataFrame,
    config: SpanConfig = SpanConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate spans from each text and add a ``removed`` column with their ranges.

    Spans are compared after normalising case and whitespace. The first occurrence is kept,
    ordering by id (nulls last), text hash and start offset. Rows with the same id and text count
    as one document and get the same result. An exact duplicate of at least
    ``config.passage_words`` words always has a span removed, regardless of sentence boundaries.

    Texts that are null, empty or too short for a span are unchanged. A text made up entirely of
    duplicates becomes empty. ``removed`` holds offsets into the original text.
    """
    spans = find_repeated_spans(docs, config, id_column, text_column)
    spans_by_doc = spans.groupBy(
        row_key(F.col("id"), F.col("text_hash")).alias("key")
    ).agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    temp_name = unique_column_name(docs, "cut")
    join_key = row_key(F.col(id_column), text_hash(text_column))
    temp_col = F.col(temp_name)
    remove_udf = F.arrow_udf(_remove_spans, f"text string, removed {_RANGES_TYPE}")
    output_columns = {
        text_column: F.coalesce(temp_col["text"], text_column),
        "removed": temp_col["removed"],
    }
    return (
        with_lookup_value(docs, join_key, materialise(spans_by_doc), temp_name)
        .withColumn(
            temp_name,
            remove_udf(
                F.when(temp_col.isNotNull(), to_valid_utf8(text_column)), temp_col
            ),
        )
        .withColumns(output_columns)
        .drop(temp_name)
    )
