"""Near-duplicate detection by SimHash (Charikar 2002) and multi-index hashing (Norouzi et al. 2012).

Fingerprints are split into segments. Two fingerprints that are close overall must be very close in
at least one segment, so each probes an index with a small Hamming ball around each of its segments,
and candidates are verified against the full Hamming distance. Matches are grouped into connected
components, and one document per component is kept.

Fingerprints are deduplicated before the search, so exact duplicates add no candidate pairs.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, combinations, islice, pairwise, repeat, tee

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from straphanger.llm.frames import deduplicate_by_key, row_key, salted_join, text_hash
from straphanger.llm.workers import BLOCK_BYTES, make_blockwise_udf
from straphanger.network.components import connected_components
from straphanger.scratch import ScratchTables, materialise, scratch_space

BITS = 64

# Segment buckets with more fingerprints than this are excluded from pairwise comparison.
CROWDED_BUCKET = 64

_SEED = 42
_HASHES_AT_ONCE = 1 << 15


def segment_bits(num_segments: int) -> list[range]:
    """Split a fingerprint's bit positions into ``num_segments`` ranges of nearly equal width."""
    return [
        range(*bounds)
        for bounds in pairwise(
            BITS * n // num_segments for n in range(num_segments + 1)
        )
    ]


def mask_of(bits: Iterable[int]) -> int:
    """Return a bitmask with only the given bits set."""
    return sum(1 << bit for bit in bits)


def hamming_ball(bits: range, radius: int) -> list[int]:
    """Return every mask that flips at most ``radius`` of the given bits."""
    return [
        mask_of(subset)
        for size in range(radius + 1)
        for subset in combinations(bits, size)
    ]


def _iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Yield the words of a text in chunks of bounded size."""
    while text:
        words = text.split(None, BLOCK_BYTES)
        text = words.pop() if len(words) > BLOCK_BYTES else b""
        yield words


def fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Return the SimHash (bitwise majority of the shingle hashes) as eight little-endian bytes."""
    words = chain.from_iterable(_iter_word_chunks(text.lower()))
    head = list(islice(words, shingle_words))
    word_iters = tee(chain(head, words), len(head))
    shingles = map(
        b" ".join, zip(*(islice(it, n, None) for n, it in enumerate(word_iters)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _HASHES_AT_ONCE), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _fingerprints(
    docs: DataFrame, shingle_words: int, id_column: str, text: str
) -> DataFrame:
    """Materialise each row's ``id``, ``text_hash`` and ``fingerprint`` with a unique ``serial``."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_block(texts: pa.Array) -> pa.Array:
        buffer = b"".join(
            fingerprint(text or b"", shingle_words) for text in texts.to_pylist()
        )
        return pa.array(np.frombuffer(buffer, "<i8"))

    fingerprint_udf = make_blockwise_udf(docs.sparkSession, fingerprint_block, "long")
    return materialise(
        docs.select(
            F.col(id_column).alias("id"),
            text_hash(text).alias("text_hash"),
            fingerprint_udf(F.col(text).cast("binary")).alias("fingerprint"),
        ).withColumn("serial", F.monotonically_increasing_id())
    )


def _to_long_literal(mask: int) -> str:
    """Format ``mask`` as a signed 64-bit SQL literal with the same bit pattern."""
    return f"{mask - (mask >> BITS - 1 << BITS)}L"


def _rows_of(values: Iterable[tuple[int, ...]], *names: str) -> Column:
    """Build a generator column that explodes literal mask tuples into rows."""
    structs = (f"struct({', '.join(map(_to_long_literal, row))})" for row in values)
    return F.inline(F.expr(f"array({', '.join(structs)})")).alias(*names)


def _probe_segments(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return (``fingerprint``, ``other``) pairs within Hamming distance ``max_distance``.

    ``other`` is null when a probe hits an oversized bucket, whose members are not compared.
    """
    # Each radius-1 segment accounts for two differing bits, and a final radius-0 segment for one.
    segments = segment_bits(max_distance // 2 + 1)
    radii = [1] * (len(segments) - 1) + [max_distance % 2]
    probe_masks = [
        (mask_of(s), flip)
        for s, r in zip(segments, radii)
        for flip in hamming_ball(s, r)
    ]

    fp = F.col("fingerprint")
    other_fp = F.col("other")
    flip = F.col("flip")
    segment_value = fp.bitwiseAND(F.col("segment"))
    join_keys = ["segment", "value"]
    entries = fingerprints.select(fp, _rows_of(zip(map(mask_of, segments)), "segment"))
    entries = entries.select("segment", segment_value.alias("value"), fp.alias("other"))
    hot_keys = (
        entries.groupBy(*join_keys)
        .count()
        .filter(F.col("count") > max_bucket_size)
        .select(*join_keys)
    )
    index_df = entries.join(hot_keys, join_keys, "left_anti").unionByName(
        hot_keys, allowMissingColumns=True
    )

    # Matching is symmetric, so only probe from the larger segment value to the smaller.
    probes = (
        fingerprints.select(fp, _rows_of(probe_masks, "segment", "flip"))
        .withColumn("value", segment_value.bitwiseXOR(flip))
        .filter(F.col("value") <= segment_value)
    )
    is_match = (F.bit_count(fp.bitwiseXOR(other_fp)) <= max_distance) & (
        (flip != 0) | (other_fp < fp)
    )
    return (
        probes.join(index_df, join_keys)
        .filter(other_fp.isNull() | is_match)
        .select(fp, other_fp)
    )


def _link_by_ball_intersection(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges connecting fingerprints within ``max_distance`` without enumerating all pairs.

    Two fingerprints match if and only if their Hamming balls of half that distance intersect. All
    fingerprints whose ball contains a point are linked to the smallest one within
    ``max_distance // 2`` of it. The ball size bounds the number of rows per point, however dense
    the fingerprints are.
    """
    fp, flip = F.col("fingerprint"), F.col("flip")
    flip_masks = hamming_ball(range(BITS), (max_distance + 1) // 2)
    min_fp = F.min(F.when(F.bit_count(flip) <= max_distance // 2, fp))
    return (
        fingerprints.select(fp, _rows_of(zip(flip_masks), "flip"))
        .select(fp, min_fp.over(Window.partitionBy(fp.bitwiseXOR(flip))).alias("other"))
        .filter(F.bit_count(fp.bitwiseXOR(F.col("other"))).between(1, max_distance))
    )


def find_fingerprint_links(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: ScratchTables,
    max_bucket_size: int = CROWDED_BUCKET,
) -> DataFrame:
    """Return (``fingerprint``, ``other``) edges with the same components as an all-pairs search.

    The fingerprints must be distinct. Those that probe an oversized bucket, including its members,
    are linked to each other by a second exact search with linear cost.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    pairs = scratch.save(_probe_segments(fingerprints, max_distance, max_bucket_size))
    unresolved = pairs.filter(F.col("other").isNull()).select("fingerprint").distinct()
    return pairs.dropna().union(_link_by_ball_intersection(unresolved, max_distance))


def _group(rows: DataFrame, max_distance: int) -> tuple[DataFrame, DataFrame]:
    """Return each distinct fingerprint's ``root``, and each root's ``first`` row and ``size``."""
    sort_key = F.struct(
        F.col("id").isNull().alias("unnamed"), "id", "text_hash", "serial"
    )
    distinct_df = materialise(
        rows.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("size")
        )
    )
    with scratch_space(rows.sparkSession) as scratch:
        edges = find_fingerprint_links(distinct_df, max_distance, scratch)
        roots = connected_components(
            edges.select(F.array("fingerprint", "other").alias("members"))
        )
    members = distinct_df.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = members.withColumn("root", F.coalesce("root", "fingerprint"))
    components = members.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("size").alias("size")
    )
    return members.select("fingerprint", "root"), components


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint``, ``component_id``, ``component_size`` and ``kept``.

    Text is ASCII-lowercased and split on ASCII whitespace, and the XXH64 of every shingle
    contributes to the fingerprint. A text shorter than ``shingle_words`` forms a single shingle.
    Null and blank texts get fingerprint 0, which is matched like any other.

    ``component_id`` is the smallest id reachable through edges of at most ``max_distance`` bits,
    and is null only if all those ids are null. Exactly one row per component is kept, even if its
    id is duplicated. No other input columns are read or returned.
    """
    rows = _fingerprints(docs, shingle_words, id_column, text_column)
    roots, components = _group(rows, max_distance)
    component_lookup = salted_join(roots, components, ["root"], "fingerprint")
    return salted_join(rows, component_lookup, ["fingerprint"], "serial").select(
        F.col("id").alias(id_column),
        "fingerprint",
        F.col("first.id").alias("component_id"),
        F.col("size").alias("component_size"),
        (F.col("serial") == F.col("first.serial")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` marks as kept, with all input columns."""
    _, components = _group(
        _fingerprints(docs, shingle_words, id_column, text_column), max_distance
    )
    keys_to_keep = components.select(
        row_key(F.col("first.id"), F.col("first.text_hash"))
    )
    return deduplicate_by_key(
        docs, row_key(F.col(id_column), text_hash(text_column)), keys_to_keep
    )
