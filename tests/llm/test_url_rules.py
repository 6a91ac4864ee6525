"""All hosts in these tests are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from straphanger.llm import queries
from straphanger.llm.url_rules import UrlRules, find_entries, apply_url_rules
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    collect_by_doc_id,
    documents,
    create_edge_case_documents,
)


def build_url_rules(spark, rules, output_dir, **options):
    rules_df = spark.createDataFrame(
        list(rules), "host string, path string, verdict string"
    )
    UrlRules.compile(rules_df, str(output_dir), **options)
    return UrlRules.open(spark, str(output_dir))


def test_key_collisions_are_resolved_by_name():
    entries = pa.record_batch({"key": [-5, 7, 7, 7], "name": ["a", "b", "c", "d"]})
    keys = np.array([7, 7, 7, -5, -5, 9])
    names = pa.array(["d", "b", "x", "a", "b", "d"])
    assert find_entries(entries, keys, names).tolist() == [3, 1, -1, 0, -1, -1]


def test_sharded_rule_lookup_matches_brute_force(spark, tmp_path):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/x", "/", "/xy"], k=rng.randrange(4)))

    verdicts = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(150)
    }
    rows = [(*key, verdict) for key, verdict in verdicts.items()]
    rules = build_url_rules(spark, rows, tmp_path, shard_bytes=2000)
    assert len(rules.files) > 3
    pages = documents(
        spark, ["http://{}{}?q".format(*generate_host_and_path()) for _ in range(500)]
    )
    for row in apply_url_rules(pages, rules, "text", default="block").collect():
        matching_rules = [
            (len(host + path), len(host), host + path, verdict)
            for (host, path), verdict in verdicts.items()
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert (row.rule, row.verdict) == max(
            matching_rules, default=(0, 0, None, "block")
        )[2:]


def test_handles_edge_case_urls_and_rules(spark, tmp_path):
    rules = [("COM", "/", "allow"), ("É.com", "en", "allow"), ("É.com", "/en", "block")]
    rules += [
        ("org", None, "block"),
        (None, "/", "block"),
        ("net", "/", None),
        ("", "", "block"),
    ]
    long_host = "a." * 200_000 + "org"
    expected = {
        None: ("", "", None, "allow"),
        "a.com/en": ("", "", None, "allow"),
        "HTTP://X.É.COM/en/A#x?y": ("x.É.com", "/en/A", "É.com/en", "block"),
        "http://xÉ.com/en?u=http://b.org/": ("xÉ.com", "/en", "com/", "allow"),
        "http://a.com?/": ("a.com", "", None, "allow"),
        "http://a.net/": ("a.net", "/", None, "allow"),
        f"://{long_host}": (long_host, "", "org", "block"),
    }
    actual = apply_url_rules(
        documents(spark, expected), build_url_rules(spark, rules, tmp_path), "text"
    )
    assert_same_rows(
        actual.drop("doc_id"), [(url, *row) for url, row in expected.items()]
    )


def test_empty_rules_or_input_block_nothing(spark, tmp_path):
    rules = build_url_rules(spark, [], tmp_path)
    rows = apply_url_rules(
        create_edge_case_documents(spark, "host", "verdict"), rules, "text"
    ).collect()
    assert_extra_columns_preserved(rows)
    assert set(collect_by_doc_id(rows, "verdict").values()) == {"allow"}
    assert apply_url_rules(documents(spark, []), rules, "text").collect() == []


def test_rejects_unknown_verdicts_and_oversized_rule_lists(spark, tmp_path):
    with pytest.raises(Exception, match="not a verdict: deny"):
        build_url_rules(spark, [("com", "/", "deny")], tmp_path)
    with pytest.raises(ValueError, match="max_bytes"):
        build_url_rules(spark, [("com", "/", "block")], tmp_path, max_bytes=10)


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.evaluate_url_policy(spark, data_dir), queries.URL_VERDICTS_SQL, data_dir
    )
