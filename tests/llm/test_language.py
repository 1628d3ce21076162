"""Test language identification on held-out documents and on synthetic ones that only metadata hints can resolve."""

import random

import pytest
from pyspark.sql import functions as F

from starload.llm import markup
from starload.llm.language import (
    UNDETERMINED,
    fit_text_model,
    identify_languages,
    keep_languages,
)
from starload.llm.queries import language_verdicts, read_table
from starload.scratch import create_local_df
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    read_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

GERMAN = "und der zug wird kurz " * 4
FRENCH = "les joyeux amis vite " * 4
EITHER = "hotel"
FOREIGN_TEXT = "совсем другой язык"


def make_language_hints():
    return {"host": F.col("source"), "declared": F.col("lang")}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, f"{GERMAN} {EITHER}", "de-AT"),
        (2, f"{FRENCH} {EITHER}", "FR"),
        (3, None, "fr"),
        (4, "x", None),
    ]
    return fit_text_model(
        create_documents_df(spark, [*rows, *rows, (5, FOREIGN_TEXT, "de")])
    )


@pytest.mark.parametrize("tables_are_large", [False, True])
def test_hints_resolve_ambiguous_text_without_overriding_unambiguous_text(
    spark, model, request, tables_are_large
):
    if tables_are_large:
        request.getfixturevalue("large_tables")
    background_rows = [(GERMAN, "de", "www.berg.com")] * 30 + [
        (FRENCH, "fr", "www.mer.co.uk")
    ] * 30
    cases = {
        "declared": (EITHER, "fr-CA", None, "fr"),
        "suffix": (EITHER, None, "unseen.de", "de"),
        "host": (EITHER, None, "WWW.berg.com.", "de"),
        "domain": (EITHER, None, "new.mer.co.uk", "fr"),
        "text over all": (FRENCH, "de", "www.berg.com", "fr"),
        "no evidence": (EITHER, None, None, None),
        "foreign script": (FOREIGN_TEXT, "de", "www.berg.com", None),
        "no letters": ("12 + 34 \N{GRINNING FACE}", "de", "www.berg.com", None),
    }
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, *row[:3])
            for doc_id, row in enumerate([*cases.values(), *background_rows])
        ],
    )
    predictions = sorted(
        identify_languages(docs_df, model, **make_language_hints()).collect()
    )
    actual = {
        name: row.language if row.kept else None
        for name, row in zip(cases, predictions)
    }
    assert actual == {name: case[3] for name, case in cases.items()}


def test_uninformative_language_tag_gives_low_confidence(spark, model):
    rows = [(0, EITHER, "de")] + [
        (1, text, "de") for text in (GERMAN, FRENCH) for _ in range(300)
    ]
    prediction = (
        identify_languages(
            create_documents_df(spark, rows), model, **make_language_hints()
        )
        .filter("doc_id = 0")
        .first()
    )
    assert prediction.confidence < 0.6


def test_filter_preserves_target_language_rows_and_drops_others(spark, model):
    german_rows = [
        (None, GERMAN, None, None),
        (1, GERMAN * 9000, "fr", "a"),
        *[(2, GERMAN, "de", "a")] * 2,
    ]
    other_rows = [
        (2, FRENCH, "fr", "a"),
        *(row for row in make_edge_case_rows() if len(row[1] or "") < 3),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, german_rows + other_rows)
    )
    assert_same_rows(
        keep_languages(docs_df, model, ["de"], **make_language_hints()),
        with_conflicting_columns(create_documents_df(spark, german_rows)),
    )


def test_edge_case_rows_are_undetermined_without_training_labels(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows())
    )
    predictions_df = identify_languages(
        docs_df, fit_text_model(create_documents_df(spark, [])), **make_language_hints()
    )
    assert [(row.language, row.kept) for row in predictions_df.collect()] == [
        (UNDETERMINED, False)
    ] * len(make_edge_case_rows())


def test_text_only_accuracy_on_held_out_snippets(spark, sample):
    rng = random.Random(1)
    held_out = [row for row in read_rows(sample, "documents") if row["doc_id"] % 2]
    snippets = [
        (row["doc_id"], " ".join(rng.choices(row["text"].split(), k=12)), row["lang"])
        for row in held_out
    ]
    model = fit_text_model(
        read_table(spark, sample, "documents").filter("doc_id % 2 = 0"),
        rows_per_language=40,
    )
    predictions = identify_languages(
        create_documents_df(spark, snippets), model, ids=["lang"]
    ).collect()
    assert sum(row.language == row.lang for row in predictions) > 0.97 * len(held_out)


def test_identifies_language_of_sample_documents_and_pages(spark, sample):
    predictions = language_verdicts(spark, sample).collect()
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample, "documents")}
    assert len(predictions) == len(labels) + len(read_rows(sample, "pages"))
    assert sum(row.kept for row in predictions) > 0.99 * len(predictions)
    assert sum(
        row.language == labels.get(row.doc_id) for row in predictions
    ) > 0.98 * len(labels)


def test_extracts_host_language_tag_and_visible_text_from_pages(spark):
    pages = [
        (
            "HTTPS://me@Shop.Example.FR:80/a?b",
            '<HTML dir=ltr LANG="fr-CA"><script>x="<p>"</script>a&amp;<!-- > -->b',
        ),
        (
            "//example.org",
            "<meta content='de' http-equiv=Content-Language><p lang=en>1 < 2<style>never closed",
        ),
        ("no address", ""),
        (None, None),
    ]
    url, html = F.col("url"), F.col("html")
    actual_df = create_local_df(spark, pages, "url string, html string").select(
        markup.url_host(url),
        markup.declared_language(html),
        F.trim(markup.visible_text(html)),
    )
    expected = [
        ("shop.example.fr", "fr-CA", "a  b"),
        ("example.org", "de", "1 < 2"),
        (None, None, ""),
        (None,) * 3,
    ]
    assert_same_rows(actual_df, expected)
