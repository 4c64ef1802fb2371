"""Tests for language ID and quality scoring: individual signals and held-out accuracy."""

import pytest
from pyspark.sql.functions import col, lit, when

from orgpulse.llm import queries
from orgpulse.llm.filters.language import identify_languages, extract_page_signals
from orgpulse.llm.filters.quality import NeighbourVote, score_quality
from orgpulse.llm.filters.trigrams import TrigramModel
from tests.llm.support import SYLLABLES, documents, generate_text, stored

# A word shared by all synthetic languages, so only the other signals can determine its language.
NEUTRAL_TEXT = "mmxmm"
EVIDENCE_SCHEMA = "doc_id long, text string, declared string, address string"


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (n, f"{generate_text(n, 200, language)[:600]} {NEUTRAL_TEXT}", language.upper())
        for n, language in enumerate(list(SYLLABLES) * 40)
    ]
    rows += [(None, None, "en"), (-1, "zzz", None)]
    return TrigramModel.fit(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")
    )


def run_language_id(spark, model, rows, **options):
    signals = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], EVIDENCE_SCHEMA
    )
    return sorted(identify_languages(signals, model, **options).collect())


def test_each_signal_resolves_ambiguous_text(spark, language_model):
    cases = {
        (NEUTRAL_TEXT, "fr-CA", None): "fr",
        (NEUTRAL_TEXT, None, "https://user@new.example.de:8080/x.fr"): "de",
        (NEUTRAL_TEXT, None, "http://FR.portal.co.uk/page"): "fr",
        (NEUTRAL_TEXT, None, "unseen.portal.co.uk"): "de",
        (NEUTRAL_TEXT, "xx", "unseen.other.com"): "en",
        (generate_text(1, 40, "en"), "de", "de.portal.co.uk"): "en",
    }
    hosts = [
        ("fr", "fr.portal.co.uk", 30),
        ("de", "de.portal.co.uk", 90),
        ("en", "a.shop.com", 99),
    ]
    hosts += [("en", "www.other.co.uk", 300)]
    corpus = [
        (generate_text(n, 30, lang), None, host)
        for lang, host, num_pages in hosts
        for n in range(num_pages)
    ]
    result = run_language_id(spark, language_model, [*cases, *corpus])
    assert [row.language for row in result[: len(cases)]] == list(cases.values())


def test_unreliable_declared_language_is_overridden(spark, language_model):
    corpus = [(generate_text(n, 30, "de"), "en", None) for n in range(50)]
    corpus += [(generate_text(n, 30, "en"), None, None) for n in range(50)]
    assert (
        run_language_id(spark, language_model, [(NEUTRAL_TEXT, "en", None), *corpus])[
            0
        ].language
        == "de"
    )


def test_unknown_and_unwanted_languages_are_rejected(
    spark, language_model, no_broadcasts
):
    unknown = [None, "", "123 ?!", "это совсем другой язык", "qjv xkp bfgq vvjp kqqb"]
    mixed_text = (
        generate_text(1, 2000, "en") + " " + generate_text(1, 200_000, "fr").upper()
    )
    rows = [
        (text, "fr", "a.fr")
        for text in [*unknown, generate_text(1, 30, "de"), mixed_text]
    ]
    result = run_language_id(spark, language_model, rows, wanted=["fr"])
    assert [row[1:] for row in result] == [
        *[("und", 0.0, False)] * len(unknown),
        ("de", 1.0, False),
        ("fr", 1.0, True),
    ]


def test_language_id_handles_edge_case_inputs(spark, language_model):
    rows = [
        (1, generate_text(1, 30), "", "://"),
        (None, generate_text(1, 30), None, "." * 5000),
    ] * 2
    signals = spark.createDataFrame(rows, EVIDENCE_SCHEMA).withColumn(
        "language", lit("clash")
    )
    result = identify_languages(signals, language_model).collect()
    assert [row.language for row in result] == ["en"] * 4
    assert identify_languages(signals.limit(0), language_model).isEmpty()
    empty_model = TrigramModel.fit(signals.withColumn("lang", lit(None).cast("string")))
    result = identify_languages(signals, empty_model).collect()
    assert {row[1:] for row in result} == {("und", 0, False)}


def test_extracts_visible_text_and_declared_language(spark):
    html = "<HTML dir=ltr LANG='de-AT'><script>a='</p>'</script>"
    html += "<!-- <b> --><p>ein&nbsp;Wort<style>x"
    rows = [(1, "u", html), (2, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    page, null_page = extract_page_signals(pages).collect()
    assert (page.text.split(), page.declared, page.address) == (
        ["ein", "Wort"],
        "de-AT",
        "u",
    )
    assert null_page == (2, None, None, None)


def test_language_query_on_held_out_documents_and_pages(spark, sample_sources):
    result = queries.languages(spark, sample_sources).collect()
    labels = {doc["doc_id"]: doc["lang"] for doc in stored(sample_sources, "documents")}
    markup = {page["page_id"]: page["html"] for page in stored(sample_sources, "pages")}
    docs = [row for row in result if row.doc_id is not None and row.held_out]
    pages = [row for row in result if row.page_id is not None]
    assert len(result) == len(labels) + len(markup)
    assert sum(
        row.kept and row.language == labels[row.doc_id] for row in docs
    ) > 0.99 * len(docs)
    assert sum(
        f'lang="{row.language}"' in markup[row.page_id] for row in pages
    ) > 0.95 * len(pages)


def generate_corrupted_text(seed):
    """Generate deliberately corrupted synthetic text."""
    words = generate_text(seed, 60).split()
    return [" ".join(words[:3] * 20), "!! ".join(words).upper(), "$$$ ".join(words)][
        seed % 3
    ]


@pytest.fixture(scope="module")
def quality_model(spark):
    texts = [generate_text(n, 60) for n in range(90)] + [
        generate_corrupted_text(n) for n in range(90)
    ]
    texts += [None, (0, generate_text(0, 60))]
    labels = [(n, int(n < 90)) for n in range(181)]
    labels += [(0, 1), (1, None), (2, 7), (None, 0), (999, 0)]
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    return NeighbourVote.fit(
        documents(spark, texts).withColumn("label", lit(0)), labels_df
    )


def test_quality_scores_for_unseen_and_edge_case_texts(spark, quality_model):
    good = [
        (1, generate_text(500, 80)),
        (1, generate_text(500, 80)),
        (None, generate_text(501, 100_000)),
    ]
    bad = [
        generate_corrupted_text(600),
        generate_corrupted_text(601),
        generate_corrupted_text(602),
        None,
        "",
        " \n",
        generate_text(1, 50) + " OH!!" * 50_000,
    ]
    docs = documents(spark, good + bad).withColumn("score", lit("clash"))
    scores = [
        row.score for row in score_quality(docs, quality_model, docs.columns).collect()
    ]
    assert scores == pytest.approx([1] * len(good) + [0] * len(bad), abs=0.25)
    assert score_quality(docs.limit(0), quality_model).isEmpty()


def test_knn_includes_tied_neighbours_and_caps_sample_size(spark):
    docs = documents(spark, ["same words"] * 8)
    labels = docs.select("doc_id", (col("doc_id") < 2).cast("int").alias("quality"))
    assert (
        score_quality(docs, NeighbourVote.fit(docs, labels, neighbours=3)).first().score
        == 0.25
    )
    assert len(NeighbourVote.fit(docs, labels, max_examples=5).vectors) == 5
    assert (
        score_quality(docs, NeighbourVote.fit(docs, labels.limit(0))).first().score == 0
    )


def test_fit_with_duplicate_ids_is_independent_of_row_order(spark):
    rows = [
        (1, generate_text(1, 60)),
        (1, generate_corrupted_text(1)),
        (2, generate_text(2, 60)),
    ]
    labels = spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, quality int")
    dfs = (
        documents(spark, ordered_rows).coalesce(1)
        for ordered_rows in (rows, rows[::-1])
    )
    first, second = (NeighbourVote.fit(docs, labels) for docs in dfs)
    assert (first.vectors == second.vectors).all()


def test_quality_query_is_accurate_without_held_out_label_leakage(
    spark, sample_sources, tmp_path
):
    result = sorted(queries.quality_scores(spark, sample_sources).collect())
    truth = {row["doc_id"]: row["quality"] for row in stored(sample_sources, "labels")}
    correct = [
        r.predicted == truth[r.doc_id]
        for r in result
        if r.held_out and r.doc_id in truth
    ]
    assert len(correct) > 50 and sum(correct) >= 0.95 * len(correct)

    flipped = when(queries.is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels = queries.read_table(spark, sample_sources, "labels").withColumn(
        "quality", flipped
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample_sources}/documents.parquet")
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == result
