import pytest
from pyspark.sql.functions import col

from pricelake.llm import queries
from pricelake.llm.language import identify_pages, train_text_model
from pricelake.llm.markup import declared_language, extract_host
from tests.comparing import collect_sorted_rows
from tests.llm.builders import table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
SENTENCES = {
    "de": "Der schnelle Zug fährt durch die Stadt und hält nicht an jedem Bahnhof.",
    "en": "The quick train runs through the town and does not stop at every station.",
    "fr": "Le train rapide traverse la ville et ne s'arrête pas à toutes les gares.",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_text_model(
        table(
            spark,
            "lang string, text string",
            [*SENTENCES.items(), (None, "x"), ("en", None)],
        )
    )


def test_identifies_language_of_held_out_documents_from_text_only(spark, small_dir):
    docs = queries.read_table(spark, small_dir, "documents")
    is_held_out = col("doc_id") % 2 == 0
    pages = docs.filter(is_held_out).selectExpr(
        "lang AS page_id", "string(null) AS url", "text AS html"
    )
    predictions = collect_sorted_rows(
        identify_pages(pages, train_text_model(docs.filter(~is_held_out))),
        "page_id",
        "language",
    )
    assert (
        sum(expected == language for expected, language in predictions)
        >= 0.97 * len(predictions)
        > 0
    )


def test_query_predictions_match_language_in_url(spark, small_dir):
    predictions = collect_sorted_rows(
        queries.page_languages(spark, small_dir), "url", "language"
    )
    assert predictions and all(f"/{language}/" in url for url, language in predictions)


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, model):
    french_html = f"<p>{SENTENCES['fr']}</p>"
    crawl_rows = [
        (None, f"https://news.journal.com/{n}", french_html) for n in range(12)
    ]
    crawl_rows += [
        (None, f"https://site{n}.com/", f"<p>{SENTENCES['en']}</p>") for n in range(40)
    ]
    cases = [
        (
            "https://news.journal.com/a",
            f'<html lang="en"><p>{SENTENCES["de"] * 3}',
            "de",
        ),
        ("https://news.journal.com/b", '<html lang="de-AT"><p>42', "de"),
        ("https://news.journal.com/c", "<p>42</p>", "fr"),
        ("https://shop.journal.com/", "", "fr"),
        ("https://neu.example.de/", None, "de"),
        (
            "https://other.com/",
            f"<nav>{SENTENCES['de']}</nav><script>{SENTENCES['de']}</script>",
            "en",
        ),
        (None, None, "en"),
        (None, french_html * 20_000, "fr"),
    ]
    rows = crawl_rows + [
        (page_id, url, html) for page_id, (url, html, _) in enumerate(cases)
    ]
    result_df = identify_pages(
        with_conflicting_columns(
            table(spark, PAGES_SCHEMA, rows), "host", "prior", "language"
        ),
        model,
    )
    assert [
        row[1]
        for row in collect_sorted_rows(result_df, "page_id", "language")[: len(cases)]
    ] == [case[2] for case in cases]
    assert result_df.filter(col("confidence").between(1 / 3, 1)).count() == len(rows)


def test_handles_empty_inputs_and_ties(spark, model):
    blank_pages = table(spark, PAGES_SCHEMA, [(1, None, None)] * 2)
    assert (
        collect_sorted_rows(
            identify_pages(blank_pages, model), "language", "text_language"
        )
        == [("de", None)] * 2
    )
    assert collect_sorted_rows(identify_pages(blank_pages.limit(0), model)) == []
    untrained_model = train_text_model(table(spark, "lang string, text string", []))
    assert (
        collect_sorted_rows(identify_pages(blank_pages, untrained_model), "language")
        == [("und",)] * 2
    )


def test_parses_host_and_declared_language_in_various_formats(spark):
    rows = [
        (1, "HTTPS://me@WWW.Example.org.:80/a?b=@c", "<HTML dir=ltr xml:lang='PT-br'>"),
        (2, "example.net/path", '<meta http-equiv="Content-Language" content="es">'),
        (3, "/relative", '<html><p lang="it">'),
    ]
    result_df = table(spark, PAGES_SCHEMA, rows).select(
        "page_id", extract_host("url"), declared_language("html")
    )
    assert collect_sorted_rows(result_df) == [
        (1, "www.example.org", "pt"),
        (2, "example.net", "es"),
        (3, "", ""),
    ]
