import math
from collections import Counter

import numpy as np
import pytest

from fitwright.llm import language
from fitwright.llm.language import LanguageModel
from fitwright.sources.tables import small_table
from tests.helpers import rows
from tests.llm.plain import documents

LABELLED_TEXTS = [
    ("The cat and the hat, then that.", "en"),
    ("With this thing", "en"),
    ("With this thing", "en"),
    ("Die Katze und der Hut sind schön", "de"),
    ("Кошка и шляпа", "ru"),
    ("never learned", None),
    ("123 !!!", "xx"),
    (None, "yy"),
]


def fit(spark, records, **kwargs):
    return LanguageModel.fit(
        small_table(spark, records, "text string, lang string").repartition(2), **kwargs
    )


def letters(text):
    return " " + "".join(
        f"{word} "
        for word in "".join(c if c.isalpha() else " " for c in text.lower()).split()
    )


def extract_char_ngrams(text):
    return [text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)]


def test_scores_match_reference_naive_bayes_on_unhashed_ngrams(spark):
    doc_counts = Counter(lang for _, lang in LABELLED_TEXTS[:5])
    ngram_counts = {lang: Counter() for lang in ("de", "en", "ru")}
    for text, lang in LABELLED_TEXTS[:5]:
        ngram_counts[lang].update(extract_char_ngrams(letters(text)))
    texts = ["that HAT", "und der", "кошка", "an", "a", "the und", "qqq"]
    actual = rows(
        fit(spark, LABELLED_TEXTS, bucket_bits=20).identify(documents(spark, texts))
    )
    for _, text, predicted, score in actual:
        known_ngrams = [
            ngram
            for ngram in extract_char_ngrams(letters(text))
            if any(ngram in counts for counts in ngram_counts.values())
        ]
        log_joint = {
            lang: math.log(doc_counts[lang])
            + sum(
                math.log((counts[g] + 0.1) / (counts.total() + 0.1 * 2**20))
                for g in known_ngrams
            )
            for lang, counts in ngram_counts.items()
        }
        assert predicted == max(log_joint, key=log_joint.get)
        odds = [math.exp(value - log_joint[predicted]) for value in log_joint.values()]
        assert score == pytest.approx(1 / sum(odds), rel=1e-3)
    assert [row[2] for row in actual[:3]] == ["en", "de", "ru"]


def test_reloaded_model_handles_edge_case_texts_and_column_collisions(spark, tmp_path):
    fit(spark, LABELLED_TEXTS, bucket_bits=12).save(spark, str(tmp_path / "model"))
    model = LanguageModel.load(spark, str(tmp_path / "model"))
    assert model.languages == ["de", "en", "ru"]
    texts = [
        None,
        "",
        " \n",
        "12 ² 🏠 _",
        "the cat " * 20_000 + "und der schön " * 100_000,
        "the",
        "the",
    ]
    docs_df = documents(spark, texts).selectExpr(
        "*", "'old' AS score", "int(NULL) AS row"
    )
    actual = rows(model.identify(docs_df).select("doc_id", "lang_pred", "score"))
    assert [row[1:] for row in actual[:4]] == [("und", 0.0)] * 4
    assert [row[1] for row in actual[4:]] == ["de", "en", "en"]
    assert rows(model.keep_identified(docs_df)) == rows(docs_df)[4:]
    assert model.identify(docs_df.limit(0)).collect() == []


def test_breaks_ties_alphabetically(spark):
    model = fit(spark, [("same", "b"), ("same", "a")])
    assert rows(model.identify(documents(spark, ["same"]))) == [(0, "same", "a", 0.5)]
    assert (
        model.keep_identified(documents(spark, ["same"]), min_score=0.6).collect() == []
    )


def test_predicts_undetermined_without_training_labels(spark):
    model = fit(spark, [])
    assert np.shape(model.log_priors) == (0,)
    assert rows(model.identify(documents(spark, ["text"]))) == [(0, "text", "und", 0.0)]


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_CELLS", 2**11)
    with pytest.raises(ValueError, match="More than 2 languages"):
        fit(spark, LABELLED_TEXTS, bucket_bits=10)
