"""Quality filtering by importance resampling (Xie et al. 2023, "Data Selection for Language
Models via Importance Resampling").

Two generative models are fitted on hashed unigram and bigram counts: one on the target text and
one on the full raw corpus. A document's importance weight is its likelihood ratio under the two.
Adding Gumbel noise to the log weights and taking the top k draws a weighted sample without
replacement.

The text column is scanned three times (to count, rank and filter) and is never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from straphanger.llm.frames import text_hash, to_valid_utf8, with_struct_fields
from straphanger.llm.tokens import (
    HASH_MULTIPLIER,
    WORDS_AND_SYMBOLS,
    mix64,
    sizes_to_offsets,
    tokenise,
)
from straphanger.llm.workers import iter_block_slices, make_blockwise_udf, ship_package
from straphanger.scratch import scratch_space

# Weights of longer texts are normalised to this many tokens to avoid length bias.
EXCERPT_TOKENS = 128

# Both models are smoothed with the same uniform mixture, which adds this to each target bucket.
_PSEUDO_COUNT = 10.0
# Log ratios are summed in fixed point so that a text gets the same weight in every pass.
_SCALE = 1 << 20
# One fold of the labelled documents is held out of the target model to choose the sample size.
_NUM_FOLDS = 3
# Cost of dropping a target document, relative to keeping a non-target document.
_FALSE_NEGATIVE_COST = 3
_HISTOGRAM_BINS = 4096


def _ngram_buckets(texts: pa.Array, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's unigram and bigram hash buckets, and each text's token offset."""
    tokens = tokenise(texts, WORDS_AND_SYMBOLS)
    prev_hashes = np.roll(tokens.hashes, 1)
    prev_hashes[tokens.offsets[:-1][tokens.counts > 0]] = 0
    # Bigrams of identical tokens share one bucket, so repetition is detected for any word.
    bigrams = mix64(prev_hashes * HASH_MULTIPLIER + tokens.hashes) * (
        prev_hashes != tokens.hashes
    )
    buckets = np.stack([tokens.hashes, bigrams]) >> np.uint64(64 - bucket_bits)
    return buckets.view(np.int64), tokens.offsets


@dataclass(frozen=True)
class ImportanceSampler:
    """Fitted n-gram models and the sample key threshold that selects the top k documents.

    ``log_ratios`` holds log(target / raw) for each bucket, multiplied by ``_SCALE``. ``typical``
    is the mean log ratio per token of target text.
    """

    log_ratios: np.ndarray
    typical: float
    seed: int
    lowest_key: float = -math.inf

    @classmethod
    def from_counts(
        cls, target_counts: np.ndarray, raw_counts: np.ndarray, seed: int
    ) -> "ImportanceSampler":
        """Build a sampler from smoothed count ratios. Weights are uniform without target text."""
        expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
        log_ratios = np.log(
            (target_counts + _PSEUDO_COUNT) / (expected_counts + _PSEUDO_COUNT)
        )
        mean_log_ratio = (
            2 * float(target_counts @ log_ratios) / max(int(target_counts.sum()), 1)
        )
        return cls(np.round(log_ratios * _SCALE).astype(np.int32), mean_log_ratio, seed)

    def weigh(self, texts: pa.Array) -> pa.Array:
        """Compute ``log_ratio`` and ``log_weight`` for each text in a block."""
        buckets, offsets = _ngram_buckets(texts, len(self.log_ratios).bit_length() - 1)
        num_tokens = np.diff(offsets)
        ratios = (
            np.diff(
                sizes_to_offsets(self.log_ratios.take(buckets).sum(axis=0))[offsets]
            )
            / _SCALE
        )
        weights = (ratios - num_tokens * self.typical) / np.maximum(
            num_tokens / EXCERPT_TOKENS, 1
        )
        columns = [
            pa.array(values, mask=num_tokens == 0) for values in (ratios, weights)
        ]
        return pa.StructArray.from_arrays(columns, ["log_ratio", "log_weight"])

    def _verdict(self, spark: SparkSession, id_column: str, text_column: str) -> Column:
        sampler_bc = spark.sparkContext.broadcast(self)
        schema = "log_ratio double, log_weight double"
        score_udf = make_blockwise_udf(
            spark, lambda texts: sampler_bc.value.weigh(texts), schema
        )
        scores = score_udf(to_valid_utf8(text_column))
        noise = _gumbel(F.xxhash64(F.lit(self.seed), id_column, text_hash(text_column)))
        sample_key = scores["log_weight"] + noise
        is_kept = (sample_key >= self.lowest_key).eqNullSafe(True)
        return scores.withField("sample_key", sample_key).withField("kept", is_kept)

    def classify(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Add the ``log_ratio``, ``log_weight``, ``sample_key`` and ``kept`` columns.

        ``log_ratio`` is the full text's log-likelihood ratio under the two models. ``log_weight``
        subtracts the value expected for target text and normalises longer texts to
        ``EXCERPT_TOKENS``. ``sample_key`` adds noise derived from the seed, id and text, so retries
        are deterministic and duplicate rows get the same result. Null texts and texts with no
        tokens get null scores and are not kept.
        """
        return with_struct_fields(
            docs, self._verdict(docs.sparkSession, id_column, text_column)
        )

    def sample(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return the rows that ``classify`` marks as kept, preserving the input schema."""
        return docs.filter(
            self._verdict(docs.sparkSession, id_column, text_column)["kept"]
        )


def _gumbel(random_bits: Column) -> Column:
    uniform = (F.shiftrightunsigned(random_bits, 12) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def _count_ngrams(df: DataFrame, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram bucket counts for the rows where ``is_target`` is true, and for all rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << bucket_bits, np.int64)
        for batch in batches:
            is_target = batch["is_target"].fill_null(False).cast(pa.int64()).to_numpy()
            for block in iter_block_slices(batch["text"]):
                buckets, offsets = _ngram_buckets(batch["text"][block], bucket_bits)
                indices = buckets + np.repeat(
                    is_target[block] << bucket_bits, np.diff(offsets)
                )
                np.add.at(counts, indices.ravel(), 1)
        non_target, target = counts.reshape(2, -1)
        raw = non_target + target
        bucket_ids = np.flatnonzero(raw)
        yield pa.record_batch(
            {"bucket": bucket_ids, "target": target[bucket_ids], "raw": raw[bucket_ids]}
        )

    ship_package(df.sparkSession)
    totals = (
        df.mapInArrow(count_partition, "bucket long, target long, raw long")
        .groupBy("bucket")
        .agg(F.sum("target").alias("target"), F.sum("raw").alias("raw"))
        .toArrow()
    )
    target, raw = np.zeros((2, 1 << bucket_bits), np.int64)
    bucket_ids = totals["bucket"].to_numpy()
    target[bucket_ids], raw[bucket_ids] = (
        totals["target"].to_numpy(),
        totals["raw"].to_numpy(),
    )
    return target, raw


def _find_best_threshold(holdout: pa.Table) -> float:
    """Return the log weight threshold with the lowest misclassification cost on the holdout set."""
    weights, inverse = np.unique(holdout["log_weight"].to_numpy(), return_inverse=True)
    is_target = np.asarray(holdout["label"], bool)
    costs = np.cumsum(
        np.bincount(inverse, np.where(is_target, _FALSE_NEGATIVE_COST, -1))
    )[:-1]
    if not is_target.any() or costs.min(initial=0) == 0:
        return -math.inf
    return float(weights[costs.argmin() :][:2].mean())


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """Find the exact k-th largest value by iterative histogram refinement, avoiding a global sort.

    Return the minimum if there are fewer than k values, or infinity if there are none or k is 0.
    """
    value = F.col(column)
    low, high = df.agg(F.min(value), F.max(value)).first()
    if k <= 0 or low is None:
        return math.inf
    while low < high:
        bins = (
            df.filter(value.between(low, high))
            .groupBy(F.floor((value - low) / (high - low) * _HISTOGRAM_BINS))
            .agg(F.min(value), F.max(value), F.count("*"))
            .collect()
        )
        bins.sort()
        while len(bins) > 1 and k > bins[-1][3]:
            k -= bins.pop()[3]
        _, low, high, _ = bins[-1]
    return low


def fit_sampler(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "is_target",
    max_labels: int = 250_000,
    bucket_bits: int = 16,
    seed: int = 0,
) -> ImportanceSampler:
    """Fit both models and find the key threshold that selects the top ``sample_size`` documents.

    ``labels`` marks a subset of ids as target or non-target. Null ids and labels are ignored, and
    an id with conflicting labels is non-target. At most ``max_labels`` ids are used, chosen by
    hash, to bound the broadcast size. The raw model and the ranking cover every document.

    If ``sample_size`` is omitted, k is the number of documents above the weight threshold that
    best separates the holdout labels, so a clean corpus retains more than a noisy one. If no
    threshold lowers the holdout cost, every document with at least one token is kept. Rows tied
    with the k-th key are all kept.
    """
    unique_labels = (
        labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"))
        .dropna()
        .groupBy("id")
        .agg(F.bool_and(F.col("label").cast("boolean")).alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_labels)
    )
    is_holdout = F.pmod(F.xxhash64("id"), F.lit(_NUM_FOLDS)) == 0
    with scratch_space(docs.sparkSession) as scratch:
        df = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        df = df.join(F.broadcast(scratch.save(unique_labels)), "id", "left")
        is_target = (F.col("label") & ~is_holdout).alias("is_target")
        counts = _count_ngrams(
            df.select(to_valid_utf8("text").alias("text"), is_target), bucket_bits
        )
        sampler = ImportanceSampler.from_counts(*counts, seed)

        columns = (
            "log_weight",
            "sample_key",
            F.when(is_holdout, F.col("label")).alias("label"),
        )
        scored_df = scratch.save(sampler.classify(df, "id").select("id", *columns))
        scored_df = scored_df.filter(F.col("log_weight").isNotNull())
        if sample_size is None:
            # Deduplicate by id so `max_labels` bounds the rows collected. Duplicates count once.
            by_id = scored_df.dropna(subset="label").groupBy("id", "label")
            holdout_df = (
                by_id.agg(F.max("log_weight").alias("log_weight")).drop("id").distinct()
            )
            threshold = _find_best_threshold(holdout_df.toArrow())
            sample_size = scored_df.filter(F.col("log_weight") >= threshold).count()
        return replace(
            sampler, lowest_key=kth_largest(scored_df, "sample_key", sample_size)
        )
