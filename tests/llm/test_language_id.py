import pytest

from tests.llm.corpora import documents, generate_text
from tests.support import assert_same_rows
from threadtone.llm.language_id import (
    EXCERPT_CHARS,
    LanguageDictionaries,
    drop_unidentified,
    identify_languages,
    learn_dictionaries,
)

# Three synthetic languages.
SYLLABLES = {
    "aa": "tha ner on ing st",
    "bb": "ción ez ll ña que",
    "cc": "sch ung ei kü ber",
}


def text(language, seed, n_words=60):
    return generate_text(seed, n_words, SYLLABLES[language])


def make_labeled_rows():
    languages = ["aa"] * 900 + ["bb"] * 90 + ["cc"] * 3
    rows = [(n, text(language, n), language) for n, language in enumerate(languages)]
    duplicates = [(n, *rows[-1][1:]) for n in range(1000, 2000)]
    return (
        rows
        + duplicates
        + [(-1, None, "dd"), (-2, "1234", "ee"), (-3, "unlabeled", None)]
    )


@pytest.fixture(scope="module")
def model(spark):
    return learn_dictionaries(
        documents(spark, make_labeled_rows()), rows_per_language=50
    )


def test_sample_is_bounded_and_independent_of_row_order(spark, model):
    assert sorted(model.samples) == ["aa", "bb", "cc"]
    assert len(model.samples["aa"]) == 50 * (EXCERPT_CHARS + 1) - 1
    assert learn_dictionaries(documents(spark, make_labeled_rows()[::-1]), 50) == model


def test_identifies_unseen_texts_regardless_of_label(spark, model):
    languages = list(SYLLABLES) * 30
    rows = [
        (n, text(language, f"new{n}"), "aa") for n, language in enumerate(languages)
    ]
    predictions = sorted(identify_languages(documents(spark, rows), model).collect())
    assert [row.lang_pred for row in predictions] == languages
    assert all(0 < row.score <= 1 and not row.rejected for row in predictions)


def test_prediction_uses_full_text(spark, model):
    long_text = f"{text('aa', 1, 3000)} {text('bb', 1, 100_000)}"
    assert (
        identify_languages(documents(spark, [long_text]), model).first().lang_pred
        == "bb"
    )


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    valid_text = text("bb", "good")
    corpus = documents(
        spark,
        [None, "", " 12 … 🙂 ²", (None, valid_text), (7, valid_text), (7, valid_text)],
    )
    predictions = identify_languages(corpus, model).where("doc_id < 3").collect()
    assert_same_rows(predictions, [(n, "und", 0.0, True) for n in range(3)])
    identified_df = drop_unidentified(corpus, model)
    assert_same_rows(
        identified_df.collect(), corpus.where(corpus.text == valid_text).collect()
    )


def test_tie_is_rejected_and_predicts_first_language_alphabetically(spark, model):
    tied_model = LanguageDictionaries(
        {"y": model.samples["aa"], "x": model.samples["aa"]}
    )
    assert identify_languages(
        documents(spark, [text("aa", 0)]), tied_model
    ).first() == (0, "x", 0, True)


def test_empty_training_and_prediction_input(spark, model):
    empty_model = learn_dictionaries(documents(spark, []))
    assert identify_languages(documents(spark, ["word"]), empty_model).first() == (
        0,
        "und",
        0,
        True,
    )
    assert identify_languages(documents(spark, []), model).collect() == []
