import pyarrow.parquet as pq
import pytest

from straphanger.llm import digest_index, queries
from straphanger.llm.digest_index import DigestIndex
from tests.builders import read_visible_files
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import documents, create_edge_case_documents


@pytest.fixture
def add(spark, tmp_path):
    """Add each batch through a fresh index instance, simulating a new job with only the path."""

    def add_batch(rows, batch_id):
        index = DigestIndex(spark, str(tmp_path), buckets=4)
        return index.add(documents(spark, rows), batch_id).drop("digest")

    return add_batch


def test_deduplication_ignores_ascii_case_and_keeps_largest_id(add):
    rows = [
        (1, "Été A"),
        (2, "Été a"),
        (3, "été a"),
        (4, None),
        (5, ""),
        (6, "AB"),
        (None, "ab"),
    ]
    assert_same_rows(
        add(rows, "first"),
        [
            (1, 2, 2, False),
            (2, 2, 2, True),
            (3, 3, 1, True),
            (4, 5, 2, False),
            (5, 5, 2, True),
        ]
        + [(6, 6, 2, True), (None, 6, 2, False)],
    )


def test_deduplicates_across_batches_and_reruns_are_idempotent(add, tmp_path):
    add([(1, "old")], "first")
    initial_files = read_visible_files(tmp_path)
    second_batch = [(7, "OLD"), (8, "new"), (9, "new")]
    expected = [(7, 1, 1, False), (8, 9, 2, False), (9, 9, 2, True)]
    for _ in range(2):
        assert_same_rows(add(second_batch, "second"), expected)
        assert pq.read_table(tmp_path / "digests").num_rows == 2
    assert initial_files.items() < read_visible_files(tmp_path).items()
    assert_same_rows(add([(9, "new")], "third"), [(9, 9, 1, False)])


def test_index_is_sorted_and_bucket_joined_without_shuffle(add, tmp_path, monkeypatch):
    plans, materialise = [], digest_index.materialise

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialise(df)

    monkeypatch.setattr(digest_index, "materialise", capture_plan)
    add(map(str, range(200)), "first")
    assert "SortMergeJoin" in plans[-1] and "Bucketed: true" in plans[-1]
    assert plans[-1].count("Exchange") == 1
    buckets = [
        pq.read_table(path)["digest"].to_pylist()
        for path in tmp_path.glob("digests/part-*")
    ]
    assert len(buckets) == 4 and all(digests == sorted(digests) for digests in buckets)


def test_keeps_one_row_from_large_duplicate_group_with_null_ids(add):
    counts_df = (
        add([(None, "copy")] * 5000, "first").groupBy("group_size", "kept").count()
    )
    assert_same_rows(counts_df, [(5000, True, 1), (5000, False, 4999)])


def test_deduplicates_edge_case_rows_and_preserves_columns(spark, tmp_path):
    docs = create_edge_case_documents(spark, "digest", "kept")
    index = DigestIndex(spark, str(tmp_path / "it's here"))
    deduplicated_df = index.keep_new(docs, "first")
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), zip([2, 3, 4, 5, 6, 7, 8, 8, None])
    )
    assert index.keep_new(docs.limit(0), "second").collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    result = queries.find_exact_duplicates(spark, data_dir)
    assert_matches_sql(result, queries.EXACT_DUPLICATES_SQL, data_dir)
