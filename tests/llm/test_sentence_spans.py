import random
from itertools import combinations

import pytest

from straphanger.llm import queries
from straphanger.llm.sentence_spans import (
    SpanConfig,
    remove_repeated_spans,
    sentence_bounds,
)
from tests.compare import read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    collect_by_doc_id,
    documents,
    create_edge_case_documents,
    generate_text,
    words,
)


def brute_force_deduplicate_spans(docs, config):
    """Yield each text without previously seen sentence spans that meet the length thresholds."""
    seen = set()
    for sentences in docs:
        duplicate_indices = set()
        for start, end in combinations(range(len(sentences) + 1), 2):
            span = "".join(sentences[start:end])
            word_count = len(span.split())
            if (
                word_count >= config.ample_words
                or end - start >= config.sentences
                and word_count >= config.min_words
            ):
                duplicate_indices.update(range(start, end) if span in seen else ())
                seen.add(span)
        yield "".join(
            sentence
            for i, sentence in enumerate(sentences)
            if i not in duplicate_indices
        )


def test_splits_sentences_at_terminal_punctuation_and_newlines():
    text = ' One 3.5 two. "Three?!" Four\n\nfive。six'
    bounds = sentence_bounds(text)
    sentences = [text[start:end] for start, end in zip(bounds, bounds[1:])]
    assert sentences == ["One 3.5 two. ", '"Three?!" ', "Four\n\n", "five。", "six"]


@pytest.mark.parametrize("partitions", [1, 7])
def test_span_deduplication_matches_brute_force(spark, partitions):
    rng = random.Random(0)
    config = SpanConfig(3, 8, 14)
    sentence_pool = [
        f"{generate_text(seed, 1, length)} "
        for seed, length in enumerate([1, 1, 2, 3, 5, 7, 9])
    ]
    docs = [rng.choices(sentence_pool, k=rng.randrange(14)) for _ in range(120)]
    deduplicated = remove_repeated_spans(
        documents(spark, map("".join, docs), partitions), config
    )
    assert collect_by_doc_id(deduplicated, "text") == dict(
        enumerate(brute_force_deduplicate_spans(docs, config))
    )


def test_duplicate_passage_is_kept_only_in_first_document(spark):
    passage = generate_text(0, 7)
    contexts = {
        doc_id: (f"{generate_text(doc_id, 2)}\n", generate_text(-doc_id - 5000, 2))
        for doc_id in range(1, 2000)
    }
    rows = [
        (doc_id, f"{prefix}{passage.upper()}  {suffix}")
        for doc_id, (prefix, suffix) in contexts.items()
    ]
    deduplicated = remove_repeated_spans(
        documents(spark, [*rows, (0, passage), (None, passage)], 5)
    )
    expected = {
        doc_id: prefix + suffix for doc_id, (prefix, suffix) in contexts.items()
    }
    assert collect_by_doc_id(deduplicated, "text") == expected | {0: passage, None: ""}


def test_deduplicates_51_word_passage_with_any_punctuation_and_preserves_context(spark):
    rng = random.Random(0)

    def generate_punctuated_text(seed, word_count, stop_weight):
        separators = rng.choices(
            [" ", ". ", "\n"], [1, stop_weight, stop_weight / 3], k=word_count
        )
        return "".join(
            word + separator
            for word, separator in zip(words(seed, word_count), separators)
        )

    originals, duplicates = [], []
    for doc_id, stop_weight in enumerate([0, 0.02, 0.05, 0.3] * 100):
        contexts = [
            generate_punctuated_text(10**4 * n + doc_id, rng.randrange(70), stop_weight)
            for n in range(1, 5)
        ]
        passage = generate_punctuated_text(doc_id, 51, stop_weight)
        originals.append(contexts[0] + passage + contexts[1])
        duplicates.append((contexts[2], passage, contexts[3]))
    docs = documents(spark, [*originals, *map("".join, duplicates)])
    deduplicated = collect_by_doc_id(remove_repeated_spans(docs), "text")
    assert [deduplicated[doc_id] for doc_id in range(len(originals))] == originals
    for doc_id, (prefix, _, suffix) in enumerate(duplicates, len(originals)):
        assert deduplicated[doc_id].startswith(prefix) and deduplicated[
            doc_id
        ].endswith(suffix)
        assert (
            len(deduplicated[doc_id].split()) - len((prefix + suffix).split())
            <= 51 - SpanConfig().min_words
        )


def test_edge_case_rows_are_unchanged(spark):
    rows = remove_repeated_spans(
        create_edge_case_documents(spark, "removed", "start")
    ).collect()
    assert_extra_columns_preserved(rows)
    assert all(
        (row.doc_id, row.text) in EDGE_CASE_ROWS and row.removed == [] for row in rows
    )
    assert remove_repeated_spans(documents(spark, [])).collect() == []
    assert collect_by_doc_id(
        remove_repeated_spans(documents(spark, [None])), "text"
    ) == {0: None}


def test_query_accounts_for_every_character(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    rows = queries.deduplicate_passages(spark, data_dir).collect()
    lengths = {row.doc_id: len(row.text) + row.n_removed_chars for row in rows}
    assert lengths == {doc_id: len(text) for doc_id, text in texts.items()}
    long_texts = [row.text for row in rows if len(row.text.split()) > 50]
    assert len(long_texts) == len(set(long_texts)) > len(texts) / 2
