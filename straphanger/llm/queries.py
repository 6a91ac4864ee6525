"""Queries over a directory of corpus tables, with DuckDB SQL equivalents where possible.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url), each at ``{name}.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from straphanger.llm.decontamination import find_leaks
from straphanger.llm.digest_index import DigestIndex
from straphanger.llm.language import identify_languages, train_language_model
from straphanger.llm.pieces import encode_and_verify
from straphanger.llm.resampling import fit_sampler
from straphanger.llm.secret_scan import KNOWN_PATTERNS, scan_secrets
from straphanger.llm.sentence_spans import remove_repeated_spans
from straphanger.llm.simhash import group_near_duplicates
from straphanger.llm.surrogates import pseudonymise_pii
from straphanger.llm.url_rules import ALLOW, BLOCK, UrlRules, apply_url_rules
from straphanger.scratch import new_scratch_path
from straphanger.sources.tables import create_dataframe
from straphanger.storage import literal_path

# Crawl policy rules as (host, path, verdict).
URL_POLICY = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

SURROGATE_KEY_SETTING = "spark.straphanger.surrogates.secret"
# This key is public, so use it only for trial runs.
TRIAL_KEY = "straphanger trial run"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(literal_path(f"{data_dir}/{name}.parquet"))


def build_target_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an ``is_target`` flag per labelled document, marking high-quality training text."""
    is_target = (F.col("quality") == 1).alias("is_target")
    return read_table(spark, data_dir, "labels").select("doc_id", is_target)


def encode_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document with SentencePiece and check that the ids decode back to its text."""
    return encode_and_verify(read_table(spark, data_dir, "documents"), model_path)


def detect_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's languages, excluding a 20% ``held_out`` split from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(0)
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    predictions_df = identify_languages(docs, model)
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "languages"
    )


def find_secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind and a digest of known-pattern spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    kinds = [pattern.kind for pattern in KNOWN_PATTERNS]
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        (F.size("secrets") - F.size(filter_by_kind(*kinds)))
        .cast("long")
        .alias("n_entropy"),
    )


def find_exact_duplicates(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Flag the document to keep per exact-duplicate group, using ``index_dir`` or a new index."""
    index = DigestIndex(spark, index_dir or new_scratch_path(spark, "digest-index"))
    flagged_df = index.add(read_table(spark, data_dir, "documents"), batch=data_dir)
    return flagged_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


EXACT_DUPLICATES_SQL = """
WITH hashed AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, text_sha256
FROM hashed
WINDOW copies AS (PARTITION BY text_sha256)
"""


def evaluate_url_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl policy verdict and matching rule for each page."""
    schema = {"host": "string", "path": "string", "verdict": "string"}
    policy_df = create_dataframe(spark, schema, URL_POLICY)
    rules = UrlRules.compile(policy_df, new_scratch_path(spark, "url-rules"))
    evaluated_df = apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return evaluated_df.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(repr, URL_POLICY))}),
places AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM places p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def sample_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether it is sampled for training."""
    docs = read_table(spark, data_dir, "documents")
    classified_df = fit_sampler(docs, build_target_labels(spark, data_dir)).classify(
        docs
    )
    return classified_df.select(
        "doc_id", "kept", "log_ratio", "log_weight", "sample_key"
    )


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report the removed spans."""
    deduped_df = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    removed_chars = F.aggregate(
        "removed", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return deduped_df.select(
        "doc_id", "text", removed_chars.cast("long").alias("n_removed_chars"), "removed"
    )


def pseudonymise_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII with surrogates derived from the key in ``SURROGATE_KEY_SETTING``."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, TRIAL_KEY)
    pseudonymised_df = pseudonymise_pii(read_table(spark, data_dir, "documents"), key)
    return pseudonymised_df.select(
        "doc_id", "text", F.size("replaced").alias("n_replaced"), "replaced"
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document, with their positions."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    leaks_df = find_leaks(read_table(spark, data_dir, "documents"), benchmark_df)
    contaminated = (F.size("leaks") > 0).alias("contaminated")
    return leaks_df.select(
        "doc_id", contaminated, F.size("leaks").alias("n_leaks"), "leaks"
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups_df = group_near_duplicates(docs, shingle_words=3, max_distance=2)
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
