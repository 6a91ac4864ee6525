import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from straphanger.llm import queries
from straphanger.llm.resampling import fit_sampler, kth_largest
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    create_edge_case_documents,
)


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, is_target boolean")


def test_kth_largest_is_exact_with_ties_and_outliers(spark):
    rng = random.Random(0)
    values = [rng.random() for _ in range(500)] + [0.5] * 300 + [-1e12, 1e12]
    df = spark.createDataFrame(zip([*values, None]), "key double")
    expected = [math.inf, *sorted(values, reverse=True), -1e12]
    for k in (0, 1, 2, 400, 801, 803):
        assert kth_largest(df, "key", k) == expected[k]


def test_samples_exactly_k_by_weight_regardless_of_partitioning(spark):
    docs = documents(spark, ["rare", "plain"] * 4000)
    target_labels = labels(
        spark,
        [(doc_id, True) for doc_id in range(4000) if doc_id % 2 == 0 or doc_id < 2000],
    )
    sampler = fit_sampler(docs, target_labels, sample_size=600)
    sampled = sampler.classify(docs).filter("kept").collect()
    assert len(sampled) == 600
    weights = {row.text: math.exp(row.log_ratio) for row in sampled}
    assert weights["rare"] / weights["plain"] == pytest.approx(4, rel=0.2)
    rare_fraction = np.mean([row.text == "rare" for row in sampled])
    assert rare_fraction == pytest.approx(
        weights["rare"] / sum(weights.values()), abs=0.06
    )
    repartitioned_sample = sampler.sample(docs.repartition(7)).collect()
    assert {row.doc_id for row in repartitioned_sample} == {
        row.doc_id for row in sampled
    }


def test_unlabelled_documents_are_filtered_by_quality(spark, data_dir):
    docs = queries.read_table(spark, data_dir, "documents")
    is_held_out = F.col("doc_id") % 2 == 0
    sampler = fit_sampler(
        docs, queries.build_target_labels(spark, data_dir).filter(~is_held_out)
    )
    held_out_labels = queries.read_table(spark, data_dir, "labels").filter(is_held_out)
    classified = sampler.classify(docs).join(held_out_labels, "doc_id")
    retention_rates = dict(
        classified.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] >= 0.97 and retention_rates[0] <= 0.1


@pytest.mark.parametrize(
    "known", [[], [(6, True), (8, True), (8, False), (None, True), (5, None)]]
)
def test_uninformative_labels_keep_edge_case_rows_with_tokens(spark, known):
    docs = create_edge_case_documents(spark, "kept", "label")
    sampler = fit_sampler(docs, labels(spark, known))
    rows = sampler.classify(docs).collect()
    assert_extra_columns_preserved(rows)
    assert all(row.kept == bool((row.text or "").strip()) for row in rows)
    assert sampler.sample(docs).select("kept").distinct().collect() == [("own",)]


def test_empty_corpus_returns_empty_sample(spark):
    docs = documents(spark, [])
    assert fit_sampler(docs, labels(spark, [(1, True)])).sample(docs).collect() == []
