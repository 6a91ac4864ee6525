"""All credentials in these tests are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from straphanger.llm import queries
from straphanger.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    max_window_entropy,
    scan_secrets,
)
from tests.llm.corpus import (
    LONG_TEXT,
    assert_extra_columns_preserved,
    collect_by_doc_id,
    documents,
    create_edge_case_documents,
)

BASE64 = CHARACTER_CLASSES[1].alphabet
RANDOM_KEY = "q7Zp0LxV4mTg9KcR2wYhB5nJe8UaD3sF"
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def find_known_secret_formats(text):
    matches = [
        (m, "assign")
        for m in re.finditer(f"(?ia){ASSIGNMENT_PATTERN}", text)
        if len(m[2]) >= 6
    ]
    matches += [
        (m, "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [(m, "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    matches.sort(key=lambda pair: pair[0].start())
    return [f"{kind}:{match.start()}:{match.end()}" for match, kind in matches]


def entropy(window):
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def test_known_formats_match_reference_regexes(spark, tmp_path):
    parts = ["token", "Api_Key", "PASSWD", "=", " : ", '"', "abc", "0123456789ab"]
    parts += ["AKIA", "Q7ZP0LXV", "token=", " ", "\n", "𝔴é", "\N{KELVIN SIGN}"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(400)]
    texts += [None, "token=token = abcdefg", "a" * 23, "a" * 24]
    texts += ["AKIA" + "B" * 15, "AKIA" + "B" * 16]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.find_secret_spans(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = find_known_secret_formats(texts[row.doc_id] or "")
        kind_counts = Counter(span.partition(":")[0] for span in expected)
        assert row[1:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert re.findall(r"\b(?:assign|access|hex):\d+:\d+", row.spans) == expected


def test_incremental_window_entropy_matches_brute_force(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(BASE64[: rng.randint(1, 66)], k=n)) for n in range(8, 70)
    ]
    max_entropy = max_window_entropy(F.col("text"), BASE64, 10).alias("peak")
    for doc_id, actual in collect_by_doc_id(
        documents(spark, texts).select("doc_id", max_entropy), "peak"
    ).items():
        text = texts[doc_id]
        windows = [text[start : start + 10] for start in range(len(text) - 9)]
        assert actual == pytest.approx(
            max(map(entropy, windows), default=None), abs=1e-6
        )


def test_detects_high_entropy_substring_in_low_entropy_text(spark):
    padded = "z" * 200 + RANDOM_KEY + "z" * 200
    (span,) = scan_secrets(documents(spark, [f"𝔴 {padded} x"])).first().secrets
    assert entropy(padded) < 1 and span[:3] == (2, 434, "entropy_base64")


def test_allow_list_suppresses_candidates_but_not_known_formats(spark):
    allowed_texts = [
        "3f2b8c1e-9a47-4d65-b0c3-7e5a1d9f6b28",
        "the-quick-brown-fox/jumps_over_a_lazy_dog",
        "QuickBrownFoxJumpsOverLazyDogs",
        "31415926535897932384ZQXEXAMPLEkey",
        BASE64,
        RANDOM_KEY,
    ]
    docs = documents(spark, [*allowed_texts, f"token={RANDOM_KEY}"])
    assert all(
        collect_by_doc_id(scan_secrets(docs, allow_list=()), "secrets")[doc_id]
        for doc_id in range(1, 6)
    )
    secrets_by_id = collect_by_doc_id(
        scan_secrets(docs, allow_list=[*ALLOW_LIST, RANDOM_KEY]), "secrets"
    )
    assert [
        span.kind for doc_id in sorted(secrets_by_id) for span in secrets_by_id[doc_id]
    ] == ["assign"]


def test_long_text_with_many_matches_is_fully_scanned(spark):
    text = f"{LONG_TEXT} {'passwd=hunter22 ' * 20_000}"
    spans = scan_secrets(documents(spark, [text])).first().secrets
    assert len(spans) == 20_000 and spans[-1].end == len(text) - 1


def test_edge_case_rows_have_no_secrets_and_plan_has_no_python_udfs(spark):
    scanned = scan_secrets(create_edge_case_documents(spark, "secrets"))
    rows = scanned.collect()
    assert_extra_columns_preserved(rows)
    assert all(row.secrets == [] for row in rows)
    assert not re.search(
        "Python|Arrow", scanned._jdf.queryExecution().executedPlan().toString()
    )
    assert scan_secrets(documents(spark, [])).collect() == []
