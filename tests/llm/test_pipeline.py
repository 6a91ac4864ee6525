import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from straphanger.llm.queries import read_table
from straphanger.scratch import materialise
from tests.llm.corpus import collect_by_doc_id, documents, create_edge_case_documents


def test_pipeline_removes_bad_documents_and_keeps_clean_ones(spark, data_dir, tmp_path):
    docs, labels, benchmark = (
        read_table(spark, data_dir, name)
        for name in ("documents", "labels", "benchmark")
    )
    benchmark_texts = [row.text for row in benchmark.collect()]
    texts = collect_by_doc_id(docs, "text")
    high_quality = collect_by_doc_id(
        labels.filter("quality = 1 AND toxic = 0"), "quality"
    )
    clean_texts = [
        texts[doc_id]
        for doc_id in sorted(high_quality)
        if not any(item in texts[doc_id] for item in benchmark_texts)
    ]
    first, second, third = [text for text in clean_texts if len(text) > 2000][:3]
    # Synthetic rows: spam, an exact duplicate, a near duplicate and benchmark contamination.
    injected_rows = [
        (10**6, "Buy!! now!! " * 200),
        (10**6 + 1, first),
        (10**6 + 2, second.replace(" ", "  ")),
        (10**6 + 3, f"{third[:900]} {benchmark_texts[0]}"),
    ]
    corpus = docs.unionByName(documents(spark, injected_rows), allowMissingColumns=True)
    for name, df in {
        "documents": corpus,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    result = collect_by_doc_id(corpus_pipeline.run(spark, str(tmp_path)), "round_trip")
    assert all(result.values())
    assert [doc_id for doc_id, _ in injected_rows if doc_id in result] == [10**6 + 1]
    retained_texts = [(texts | dict(injected_rows))[doc_id] for doc_id in result]
    assert len(retained_texts) == len(set(retained_texts)) and second in retained_texts
    assert len(set(clean_texts) & set(retained_texts)) >= 0.97 * len(set(clean_texts))


@pytest.mark.parametrize(
    ("stage", "rows_left"),
    list(zip(dict(corpus_pipeline.STAGES).values(), [None, 9, 8, 12, 12])),
    ids=dict(corpus_pipeline.STAGES),
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, data_dir, stage, rows_left
):
    docs = create_edge_case_documents(
        spark, "kept", "digest", "fingerprint", "leaks", "token_ids"
    )
    docs = materialise(
        docs.withColumn("tags", F.create_map(F.lit("a"), F.lit(None).cast("int")))
    )
    result = stage(spark, docs, data_dir)
    rows = result.collect()
    assert (
        len(rows) == rows_left if rows_left else all(row.text.strip() for row in rows)
    )
    assert result.columns == docs.columns or stage is corpus_pipeline.tokenise
    assert stage(spark, materialise(docs.limit(0)), data_dir).collect() == []
