"""Pipeline that converts raw documents into training-ready token IDs.

Each stage consumes the output of the previous stage. The filtering stages return rows unchanged
and preserve all input columns, regardless of their names. Empty input produces empty output,
and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from straphanger.llm.decontamination import drop_contaminated
from straphanger.llm.digest_index import DigestIndex
from straphanger.llm.pieces import encode_and_verify
from straphanger.llm.queries import read_table, build_target_labels
from straphanger.llm.resampling import fit_sampler
from straphanger.llm.simhash import drop_near_duplicates
from straphanger.scratch import (
    materialise,
    new_scratch_path,
    released_afterwards,
    scratch_space,
)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus towards the documents labelled as high quality.

    Null and blank texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return fit_sampler(docs, build_target_labels(spark, sf_dir)).sample(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ID. Null text is treated as empty."""
    return DigestIndex(spark, new_scratch_path(spark, "digest-index")).keep_new(
        docs, batch=sf_dir
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash cluster. Blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item. Null and blank texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode texts as SentencePiece IDs and verify the round trip. Null text yields null IDs."""
    return encode_and_verify(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory.

    Intermediate results are deleted before returning, leaving only the final output.
    """
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_space(spark) as scratch:
        for _, stage in filter_stages:
            with released_afterwards(spark):
                docs = scratch.save(stage(spark, docs, sf_dir))
        return materialise(final_stage(spark, docs, sf_dir))
