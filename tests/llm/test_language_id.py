import pytest
from pyspark.sql import functions as F

from loadbay.llm.language_id import identify_languages, identify_page_languages
from loadbay.llm.language_model import train_language_model
from tests.helpers import assert_rows


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    return spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))


@pytest.fixture(scope="module")
def model(corpus):
    return train_language_model(corpus.filter("doc_id % 2 = 0"), texts_per_language=100)


@pytest.fixture(scope="module")
def samples(corpus):
    return dict(corpus.groupBy("lang").agg(F.max_by("text", "n_chars")).collect())


def test_accuracy_on_held_out_documents(corpus, model):
    held_out_df = corpus.filter("doc_id % 2 = 1")
    predictions_df = identify_languages(
        held_out_df, model, groups=[F.col("source")]
    ).join(held_out_df, "doc_id")
    assert (
        predictions_df.select(F.avg(F.expr("int(language = lang)"))).first()[0] > 0.97
    )


def test_each_metadata_signal_determines_language_when_text_is_inconclusive(
    frame, model, samples
):
    def make_page(language):
        return f"<p>{samples[language][:3000]}"

    context_rows = [
        (None, f"http://www.{lang}.com/{n}", make_page(lang))
        for lang in ("de", "fr", "es", "en")
        for n in range(9)
    ]
    test_rows = [
        (1, "http://a.org/", '<html class=x lang="fr-CA"><p>42'),
        (2, "http://b.org/", '<meta content="es" http-equiv="Content-Language">'),
        (3, "http://c.at:8080/", None),
        (4, "http://d.org/es/page", ""),
        (5, "http://www.fr.com/empty", "<p>42"),
        (6, "http://new.de.com/", None),
        (7, "http://www.fr.com/fr/", f"<html lang=fr>{make_page('de')}"),
        (8, None, None),
    ]
    predictions_df = identify_page_languages(
        frame("page_id long, url string, html string", *context_rows, *test_rows), model
    )
    languages = [
        row.language
        for row in predictions_df.dropna(subset="page_id").orderBy("page_id").collect()
    ]
    assert languages == ["fr", "es", "de", "es", "fr", "de", "de", "und"]


def test_hint_contradicted_by_corpus_is_downweighted(frame, model, samples):
    rows = [
        (0, samples[lang][:3000], lang, "en") for lang in samples for _ in range(20)
    ] + [(1, "", "de", "en")]
    input_df = frame("doc_id long, text string, honest string, default string", *rows)
    predictions_df = identify_languages(
        input_df, model, hints=[F.col("default"), F.col("honest")]
    )
    assert predictions_df.filter("doc_id = 1").first().language == "de"


def test_handles_edge_case_rows(frame, model, samples):
    long_text = f"{samples['en'][:2000]} {samples['fr'] * 100}"
    rows = [
        (None, None, 1),
        (None, None, 1),
        (2, " 12 ", 1),
        (3, "Это не похоже ни на один из языков", 1),
    ]
    predictions_df = identify_languages(
        frame("doc_id long, text string, scores int", *rows, (4, long_text, None)),
        model,
    )
    expected = [
        (None, "und", None),
        (None, "und", None),
        (2, "und", None),
        (3, "und", "und"),
        (4, "fr", "fr"),
    ]
    assert_rows(predictions_df.drop("probability"), expected)


def test_language_ties_are_broken_alphabetically(frame):
    tied_df = frame(
        "doc_id long, text string, lang string",
        (1, "same words", "nn"),
        (2, "same words", "nb"),
    )
    assert {
        row.language
        for row in identify_languages(tied_df, train_language_model(tied_df)).collect()
    } == {"nb"}


def test_handles_empty_and_unlabelled_input(frame, model):
    assert (
        identify_page_languages(
            frame("page_id long, url string, html string"), model
        ).collect()
        == []
    )
    unlabelled_df = frame(
        "doc_id long, text string, lang string", (1, "some words", None)
    )
    predictions_df = identify_languages(
        unlabelled_df, train_language_model(unlabelled_df), hints=[F.lit("en")]
    )
    assert_rows(predictions_df, [(1, "und", 0.0, None)])
