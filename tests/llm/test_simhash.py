import random
import re
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from straphanger.llm import queries, simhash
from straphanger.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_links,
    group_near_duplicates,
)
from straphanger.scratch import scratch_space
from tests.compare import assert_same_rows, read_table_rows
from tests.llm.corpus import LONG_TEXT, documents, create_edge_case_documents


def reference_simhash(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


@settings(deadline=None, derandomize=True)
@given(st.text("aAbÉé \t\n\x0b\x0c\r\x1c\xa0\x00"))
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    actual = simhash.fingerprint(text.encode(), 3)
    assert int.from_bytes(actual, "little") == reference_simhash(text)


def test_shingles_span_block_boundaries(monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_BYTES", 100)
    actual = simhash.fingerprint(LONG_TEXT.encode(), 3)
    assert int.from_bytes(actual, "little") == reference_simhash(LONG_TEXT)


@pytest.mark.parametrize(
    ("distance", "crowded"), [(0, 64), (1, 2), (2, 64), (2, 3), (3, 3), (4, 64)]
)
def test_connected_components_match_all_pairs_comparison(spark, distance, crowded):
    rng = random.Random(0)
    unsigned = [0, 2**63, 2**64 - 1]
    for _ in range(300):
        flip_mask = simhash.mask_of(rng.sample(range(64), rng.randint(1, 5)))
        unsigned.append(rng.choice(unsigned) ^ flip_mask)
    signed = {value - (value >> 63 << 64) for value in unsigned}
    with scratch_space(spark) as scratch:
        df = spark.createDataFrame(zip(signed), "fingerprint long")
        edges = find_fingerprint_links(df, distance, scratch, crowded).collect()
    assert find_connected_components(signed, edges) == find_connected_components(
        signed, find_pairs_within_distance(signed, distance)
    )


def test_edge_case_rows_are_deduplicated_with_columns_preserved(spark):
    docs = create_edge_case_documents(spark, "fingerprint", "root")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated.select("doc_id"), zip([1, 4, 5, 6, 7, 8, 8, None]))
    blank_docs = (
        group_near_duplicates(docs).filter("fingerprint = 0").drop("fingerprint")
    )
    assert_same_rows(
        blank_docs, [(doc_id, 1, 4, doc_id == 1) for doc_id in (1, 2, 3, None)]
    )
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_all_pairs_comparison(spark, data_dir):
    docs = read_table_rows(data_dir, "documents")
    fingerprints = {row["doc_id"]: reference_simhash(row["text"]) for row in docs}
    components = find_connected_components(
        fingerprints.values(), find_pairs_within_distance(set(fingerprints.values()), 2)
    )
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[fingerprint]
            ),
        )
        for doc_id, fingerprint in fingerprints.items()
    ]
    actual = queries.find_near_duplicates(spark, data_dir)
    assert_same_rows(actual.select("doc_id", "fingerprint", "component_id"), expected)
