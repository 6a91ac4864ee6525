import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from straphanger.llm import queries
from straphanger.llm.decontamination import (
    HammingIndex,
    ItemIndex,
    MatchConfig,
    drop_contaminated,
    find_leaks,
)
from tests.compare import read_table_rows
from tests.llm.corpus import (
    LONG_TEXT,
    assert_extra_columns_preserved,
    collect_by_doc_id,
    documents,
    create_edge_case_documents,
    generate_text,
    words,
)


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def bag(tokens):
    weights = Counter()
    for i in range(len(tokens) - 4):
        weights[tuple(tokens[i : i + 5])] += len("".join(tokens[i : i + 5]))
    return weights


def best_similarity(text, item):
    """Compute the maximum weighted Jaccard similarity over all windows by brute force."""
    item_bag = bag(item)
    offsets = range(max(len(text) - len(item), 0) + 1)
    windows = [bag(text[i : i + len(item)]) for i in offsets]
    return max(
        (window & item_bag).total() / (window | item_bag).total() for window in windows
    )


@pytest.mark.parametrize("radius", [0, 3, 15, 30])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(0)
    fingerprints = rng.integers(0, 2**64, 300, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: n % 32]) for n in range(300)
    ]
    probes = fingerprints ^ np.array(flip_masks, np.uint64)
    groups = np.arange(300) % 3
    distances = np.bitwise_count(probes[:, None] ^ fingerprints)
    pairs = np.argwhere((distances <= radius) & (groups[:, None] == groups)).tolist()
    expected = sorted(
        [int(distances[query, entry]), query, entry] for query, entry in pairs
    )
    assert HammingIndex(fingerprints, groups, radius).near(probes, groups) == expected


@pytest.mark.parametrize(("radius", "recall"), [(64, 1), (MatchConfig().radius, 0.95)])
def test_near_duplicate_search_matches_brute_force(radius, recall):
    rng = random.Random(0)
    items = [words(seed, size) for seed, size in enumerate([5, 20, 60, 60, 90])]
    texts = []
    for seed in range(100, 250):
        edited_item = list(rng.choice(items))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(edited_item))
            edited_item[pos : pos + rng.randrange(2)] = ["edited"] * rng.randrange(2)
        texts.append(
            words(seed, rng.randrange(9)) + edited_item + words(-seed, rng.randrange(9))
        )
    expected = {
        (text_idx, item_idx): similarity
        for text_idx, text in enumerate(texts)
        for item_idx, item in enumerate(items)
        if (similarity := best_similarity(text, item)) >= 0.8
    }
    index = ItemIndex(list(enumerate(map(" ".join, items))), MatchConfig(radius=radius))
    leaks = index.find(pa.array(map(" ".join, texts)))
    actual = {
        (text_idx, hit[0]): hit[3]
        for text_idx, hits in enumerate(leaks)
        for hit in hits
    }
    assert (
        actual.keys() <= expected.keys() and len(actual) >= recall * len(expected) > 50
    )
    assert actual == expected or recall < 1


@pytest.mark.parametrize("block_chars", [500, 10**6])
def test_finds_leak_offsets_regardless_of_case_and_block_size(spark, block_chars):
    first, second, third = (generate_text(seed, 3) for seed in (11, 12, 13))
    items = [
        (1, first),
        (1, first),
        (2, second),
        (None, third),
        (4, None),
        (5, "too short"),
    ]
    texts = [
        f"𝔴 {second.upper()} {first} {first}",
        third.replace(" ", ",\n"),
        f"too short {first[: len(first) // 2]}",
    ]
    result = find_leaks(
        documents(spark, texts), benchmark(spark, items), block_chars=block_chars
    )
    start = len(second) + 3
    assert collect_by_doc_id(result, "leaks") == {
        0: [(1, start, start + len(first) - 1, 1.0), (2, 2, len(second) + 1, 1.0)],
        1: [(None, 0, len(texts[1]) - 1, 1.0)],
        2: [],
    }


def test_drops_only_the_edge_case_row_ending_with_a_benchmark_item(spark):
    docs = create_edge_case_documents(spark, "leaks")
    items = benchmark(spark, [LONG_TEXT[-400:]])
    rows = find_leaks(docs, items).collect()
    assert_extra_columns_preserved(rows)
    assert [row.doc_id for row in rows if row.leaks] == [6]
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns and clean_df.count() == len(rows) - 1


def test_empty_tables_have_no_leaks(spark):
    assert collect_by_doc_id(
        find_leaks(documents(spark, ["a"]), benchmark(spark, [])), "leaks"
    ) == {0: []}
    assert collect_by_doc_id(
        find_leaks(documents(spark, ["a"]), benchmark(spark, [""])), "leaks"
    ) == {0: []}
    items = benchmark(spark, [generate_text(1, 1)])
    assert collect_by_doc_id(
        find_leaks(documents(spark, [None, "a b"]), items), "leaks"
    ) == {0: [], 1: []}
    assert find_leaks(documents(spark, []), items).collect() == []


def test_query_flags_only_documents_containing_a_benchmark_item(spark, data_dir):
    items = [row["text"].upper() for row in read_table_rows(data_dir, "benchmark")]
    expected = {
        row["doc_id"]: any(item in row["text"].upper() for item in items)
        for row in read_table_rows(data_dir, "documents")
    }
    assert (
        collect_by_doc_id(queries.find_benchmark_leaks(spark, data_dir), "contaminated")
        == expected
    )
