import zlib

import numpy as np
import pytest

from straphanger.llm import language, queries
from straphanger.llm.language import (
    identify_languages,
    select_mixtures,
    train_language_model,
)
from tests.compare import read_table_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    collect_by_doc_id,
    documents,
    create_edge_case_documents,
    words,
)

# Three synthetic languages with disjoint consonant sets.
CONSONANTS = {"one": "bdklmnprst", "two": "cfghjqvwxz", "three": "бдклмнпрст"}


def generate_language_text(lang, seed, count):
    return " ".join(words(seed, count)).translate(
        str.maketrans("bdklmnprst", CONSONANTS[lang])
    )


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_language_text(lang, seed, 500), lang)
        for lang in CONSONANTS
        for seed in range(3)
    ]
    return train_language_model(
        create_labelled_df(spark, [*rows, ("zzz", None), (None, "one"), ("1", "no")])
    )


def test_estimates_language_proportions_in_mixed_text(spark, model):
    texts = [
        f"{generate_language_text('one', 7, 30)} {generate_language_text('two', 8, 70)}",
        f"{generate_language_text('one', 7, 50)} {generate_language_text('two', 8, 20)} {generate_language_text('three', 9, 30)}",
        f"{generate_language_text('three', 7, 300)} {generate_language_text('one', 8, 1)}",
    ]
    predictions = collect_by_doc_id(
        identify_languages(documents(spark, texts), model), "languages"
    )
    assert dict(predictions[0]) == pytest.approx({"two": 0.7, "one": 0.3}, abs=0.01)
    assert [lang for lang, _ in predictions[1]] == ["one", "three", "two"]
    assert dict(predictions[2]) == {"three": 1.0}


def test_mixture_weights_maximise_likelihood_and_penalty_controls_selection():
    likelihoods = np.array(
        [[1.0] * 60 + [0.05] * 40, [0.2] * 60 + [1.0] * 40], np.float32
    )
    grid = np.linspace(0, 1, 1001)[:, None]
    expected = grid[
        np.log(grid * likelihoods[0] + (1 - grid) * likelihoods[1]).sum(axis=1).argmax()
    ]
    weights, _ = select_mixtures(likelihoods, np.array([100]), penalty=1)
    assert weights[0] == pytest.approx(expected, abs=0.005)
    weights, _ = select_mixtures(likelihoods, np.array([100]), penalty=50)
    assert weights.ravel().tolist() == [0, 1]


def test_identical_languages_break_tie_by_name_with_half_score(spark):
    tied_model = train_language_model(
        create_labelled_df(spark, [("same words", "b"), ("same words", "a")])
    )
    (row,) = identify_languages(documents(spark, ["words"]), tied_model).collect()
    assert (row.lang_pred, row.score) == ("a", pytest.approx(0.5))


def test_edge_case_rows_get_a_language_unless_they_have_no_letters(spark, model):
    assert model.languages == ["one", "three", "two"]
    rows = identify_languages(
        create_edge_case_documents(spark, "score"), model
    ).collect()
    assert_extra_columns_preserved(rows)
    for row in rows:
        assert (row.lang_pred != "und") == any(map(str.isalpha, row.text or ""))
        assert 0 <= row.score <= 1
    assert collect_by_doc_id(rows, "lang_pred")[6] == "one"
    no_letters_df = documents(spark, ["\N{COMBINING ACUTE ACCENT}", None], 1)
    assert collect_by_doc_id(identify_languages(no_letters_df, model), "lang_pred") == {
        0: "und",
        1: "und",
    }


def test_handles_empty_training_data_and_empty_input(spark, model):
    empty_model = train_language_model(create_labelled_df(spark, []))
    assert collect_by_doc_id(
        identify_languages(documents(spark, ["a"]), empty_model), "lang_pred"
    ) == {0: "und"}
    assert identify_languages(documents(spark, []), model).collect() == []


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_CELLS", 1 << 16)
    with pytest.raises(ValueError, match="languages"):
        train_language_model(create_labelled_df(spark, [("a", "one"), ("b", "two")]))


def test_accuracy_on_held_out_documents(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(data_dir, "documents")
    }
    rows = queries.detect_document_languages(spark, data_dir).collect()
    assert collect_by_doc_id(rows, "held_out") == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )
