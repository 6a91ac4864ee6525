"""Language identification with support for multilingual documents.

Each language has a multinomial model of hashed character n-grams that assigns a likelihood to
every word. A document is modelled as a mixture that draws each word from one language.
Expectation-maximisation (EM) estimates the mixture weights, and a language is included only if
its log-likelihood gain exceeds a penalty.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from straphanger.llm.frames import to_valid_utf8, with_struct_fields
from straphanger.llm.tokens import LETTERS, TextChunk, TextBlock, sizes_to_offsets
from straphanger.llm.workers import iter_block_slices, make_blockwise_udf, ship_package

UNDETERMINED = "und"

# Limit on languages x buckets. Caps the model at 64 MB, since it is collected and broadcast.
MAX_MODEL_CELLS = 1 << 24

_ORDERS = 4
_UNIFORM_SHARE = 0.01
# Names and loan words occur in any language, so no single word may rule a language out.
_LEAST_LIKELIHOOD = 1e-4
_TOLERANCE = 1e-3

_RESULT = (
    "lang_pred string, score double, languages array<struct<lang string, share double>>"
)
_SHARES = pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()}))
_ARROW_RESULT = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "languages": _SHARES}
)


def _ngram_buckets(chunk: TextChunk, bits: int) -> Iterator[np.ndarray]:
    """Yield each letter's n-gram hash bucket, per order. N-grams stop at word boundaries."""
    padded = np.pad(chunk.codes, (1, 2))
    pos = np.flatnonzero(padded != 0)
    next_codes = padded[pos + 1]
    hashes = np.zeros(len(pos), np.uint32)
    for codes in (
        padded[pos],
        padded[pos - 1],
        next_codes,
        padded[pos + 2] * (next_codes != 0),
    ):
        hashes = (hashes + codes) * np.uint32(0x9E3779B1)
        yield (hashes >> np.uint32(32 - bits)).astype(np.intp)


def _fit_mixture_weights(
    likelihoods: np.ndarray, word_counts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each document's allowed languages with EM, returning the shares and log-likelihood.

    ``likelihoods`` has shape (languages, words), ``word_counts`` (documents,) and ``allowed``
    (languages, documents). Each document stops iterating once its own shares converge.
    """
    shares = allowed / allowed.sum(axis=0)
    log_likelihood = np.zeros(len(word_counts))
    active = np.arange(len(word_counts))
    while len(active):
        starts = sizes_to_offsets(word_counts)[:-1]
        current = shares[:, active]
        marginals = (
            np.repeat(current.astype(np.float32), word_counts, axis=1) * likelihoods
        ).sum(axis=0)
        expected = current * np.add.reduceat(likelihoods / marginals, starts, axis=1)
        shares[:, active] = expected / expected.sum(axis=0)
        log_likelihood[active] = np.add.reduceat(
            np.log(marginals), starts, dtype=np.float64
        )
        unconverged = np.abs(shares[:, active] - current).max(axis=0) > _TOLERANCE
        if not unconverged.all():
            likelihoods = likelihoods.compress(
                np.repeat(unconverged, word_counts), axis=1
            )
            active = active[unconverged]
            word_counts = word_counts[unconverged]
    return shares, log_likelihood


def select_mixtures(
    likelihoods: np.ndarray, word_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's best mixture shares and its monolingual log-likelihoods.

    The candidates are the best single language and the top k languages of the full mixture, for
    k >= 2. A document's search stops when even the full mixture's log-likelihood could not offset
    the penalty for another language.
    """
    languages = np.arange(len(likelihoods))[:, None]
    mono_scores = np.add.reduceat(
        np.log(likelihoods),
        sizes_to_offsets(word_counts)[:-1],
        axis=1,
        dtype=np.float64,
    )
    best_shares = (languages == mono_scores.argmax(axis=0)).astype(float)
    best_scores = mono_scores.max(axis=0)
    all_shares, upper_bound = _fit_mixture_weights(
        likelihoods, word_counts, np.ones_like(best_shares)
    )
    ranks = np.argsort(np.argsort(-all_shares, axis=0, kind="stable"), axis=0)
    for num_extra in range(1, len(languages)):
        cost = num_extra * penalty * np.log1p(word_counts)
        can_improve = upper_bound - cost > best_scores
        if not can_improve.any():
            break
        active_likelihoods = likelihoods.compress(
            np.repeat(can_improve, word_counts), axis=1
        )
        shares, scores = _fit_mixture_weights(
            active_likelihoods,
            word_counts[can_improve],
            ranks[:, can_improve] <= num_extra,
        )
        scores -= cost[can_improve]
        is_better = scores > best_scores[can_improve]
        improved = np.flatnonzero(can_improve)[is_better]
        best_shares[:, improved], best_scores[improved] = (
            shares[:, is_better],
            scores[is_better],
        )
    return best_shares, mono_scores


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probabilities of each n-gram bucket, with languages sorted by name."""

    languages: list[str]
    log_probabilities: np.ndarray
    bucket_bits: int

    def _word_likelihoods(self, chunk: TextChunk) -> np.ndarray:
        """Return (languages, words) likelihoods, relative to each word's most likely language."""
        buckets_by_order = list(_ngram_buckets(chunk, self.bucket_bits))
        starts = sizes_to_offsets(chunk.lengths)[:-1]
        letter_scores = (
            sum(map(table.take, buckets_by_order)) for table in self.log_probabilities
        )
        # All n-gram orders cover the same letters, so average their scores instead of summing.
        log_probs = (
            np.stack([np.add.reduceat(values, starts) for values in letter_scores])
            / _ORDERS
        )
        return np.exp(log_probs - log_probs.max(axis=0)) + np.float32(_LEAST_LIKELIHOOD)

    def _verdict(self, shares: np.ndarray, mono_scores: np.ndarray) -> tuple:
        primary, *_ = selected = np.argsort(-shares, kind="stable")[
            : np.count_nonzero(shares)
        ]
        posterior = np.exp(
            -np.logaddexp.reduce(
                mono_scores[shares == 0] - mono_scores[primary], initial=0.0
            )
        )
        mixture = [(self.languages[n], shares[n]) for n in selected]
        return self.languages[primary], shares[primary] * posterior, mixture

    def identify(self, texts: pa.Array, penalty: float) -> pa.Array:
        """Return the primary language, its score and the mixture for each text in a block."""
        block = TextBlock(texts)
        predictions = [(UNDETERMINED, 0.0, [])] * len(texts)
        if self.languages:
            parts = [
                (self._word_likelihoods(c), block.owners(c))
                for c in block.stretches(LETTERS)
            ]
            likelihoods, doc_indices = (
                np.concatenate(part, axis=-1) for part in zip(*parts)
            )
            word_counts = np.bincount(doc_indices, minlength=len(texts))
            shares, mono_scores = select_mixtures(
                likelihoods, word_counts[word_counts > 0], penalty
            )
            for row, *estimates in zip(
                np.flatnonzero(word_counts), shares.T, mono_scores.T
            ):
                if any(map(str.isalpha, block.texts[row])):
                    predictions[row] = self._verdict(*estimates)
        return pa.array(predictions, _ARROW_RESULT)


def train_language_model(
    docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    bucket_bits: int = 16,
) -> LanguageModel:
    """Train on n-gram counts from the full text of labelled rows. Unlabelled rows are ignored.

    Each task pre-aggregates its counts, so a dominant language does not become a hot key.
    """
    num_buckets = 1 << bucket_bits
    max_languages = MAX_MODEL_CELLS >> bucket_bits
    label = to_valid_utf8(label_column).alias("lang")
    labelled_df = docs.filter(F.col(label_column).isNotNull())
    languages = sorted(
        row.lang
        for row in labelled_df.select(label)
        .distinct()
        .limit(max_languages + 1)
        .collect()
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"there are more than {max_languages} languages; lower bucket_bits"
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) * num_buckets, np.int64)
        for batch in batches:
            lang_offsets = (
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy() * num_buckets
            )
            for rows in iter_block_slices(batch["text"]):
                block = TextBlock(batch["text"][rows])
                for chunk in block.stretches(LETTERS):
                    offsets = np.repeat(
                        lang_offsets[rows][block.owners(chunk)], chunk.lengths
                    )
                    for buckets in _ngram_buckets(chunk, bucket_bits):
                        np.add.at(counts, offsets + buckets, 1)
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts[cells]})

    ship_package(docs.sparkSession)
    totals = (
        labelled_df.select(label, to_valid_utf8(text_column).alias("text"))
        .mapInArrow(count_ngrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), num_buckets))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    seen = np.flatnonzero(counts.any(axis=1))
    frequencies = counts[seen] / counts[seen].sum(axis=1, keepdims=True)
    smoothed = (1 - _UNIFORM_SHARE) * frequencies + _UNIFORM_SHARE / num_buckets
    return LanguageModel(
        [languages[n] for n in seen], np.log(smoothed, dtype=np.float32), bucket_bits
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    penalty: float = 2.0,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages``, based only on each row's full text.

    ``languages`` lists the selected languages and their word shares, ordered by descending share
    and then by name. ``lang_pred`` is the first. ``score`` is its share times its posterior against
    the unselected languages. Each additional language must raise the log-likelihood by more than
    ``penalty * log(1 + word count)``.

    Returns ``und``, a score of 0 and an empty list if the text is null or has no letters, or if
    the model has no languages.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    identify_udf = make_blockwise_udf(
        spark, lambda texts: broadcast_model.value.identify(texts, penalty), _RESULT
    )
    return with_struct_fields(docs, identify_udf(to_valid_utf8(text_column)))
