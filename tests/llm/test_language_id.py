"""All URLs in this module are synthetic test data."""

import random
from collections import Counter
from itertools import product
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import col

from signalsift.llm import plans
from signalsift.llm.language_id import identify_languages, markup_language
from signalsift.llm.language_model import fit_text_model
from tests.llm.corpus import (
    PROSE,
    assert_rows_preserved,
    assert_text_not_shuffled,
    make_document,
    table,
    create_texts_df,
)
from tests.support import create_df

GERMAN = "Der schnelle braune Fuchs springt über den faulen Hund und läuft dann durch die Felder zum alten Fluss."


def test_identifies_held_out_documents_and_prefixes_from_text(spark, stored_rows):
    held_out = stored_rows[1::2]
    unlabelled_docs = [{**row, "lang": None} for row in held_out]
    prefix_docs = [
        make_document(-row["doc_id"], " ".join(row["text"].split()[:10]), None)
        for row in held_out
    ]
    rows = {
        row.doc_id: row
        for row in identify_languages(
            table(spark, stored_rows[::2] + unlabelled_docs + prefix_docs)
        ).collect()
    }
    assert (
        np.mean([rows[row["doc_id"]].language == row["lang"] for row in held_out])
        > 0.99
    )
    assert (
        np.mean([rows[-row["doc_id"]].language == row["lang"] for row in held_out])
        > 0.95
    )
    assert all(rows[row["doc_id"]].kept for row in stored_rows)


@pytest.mark.usefixtures("without_broadcasts")
def test_metadata_determines_language_only_for_ambiguous_text(spark):
    model = fit_text_model(
        create_df(
            spark,
            {"text": [f"{PROSE} Hotel", f"{GERMAN} Hotel"], "language": ["en", "de"]},
        )
    )
    baseline_rows = [
        *[(GERMAN, None, "https://www.zeitung.com/a")] * 10,
        *[(PROSE, "en", "http://english.zeitung.com")] * 10,
        *((GERMAN, "de", f"site{i}.test") for i in range(6)),
        *((PROSE, "en", f"site{i}.com") for i in range(40)),
    ]
    cases = {
        ("Hotel", None, "other.com"): "en",
        ("Hotel", "DE-at", "other.org"): "de",
        ("Hotel", None, "HTTPS://me@WWW.zeitung.com:80/b?c"): "de",
        ("Hotel", None, "english.zeitung.com"): "en",
        ("Hotel", None, "shop.site1.test"): "de",
        ("Hotel", None, "unseen.test"): "de",
        ("Hotel", None, "unseen.de"): "de",
        (PROSE, "de", "www.zeitung.com"): "en",
        ("これは日本語で書かれた短い文章です。" * 5, "en", "site1.com"): "und",
        ("12345 !!!", "en", "site1.com"): "und",
    }
    docs = table(
        spark,
        [
            make_document(doc_id, *row)
            for doc_id, row in enumerate([*cases, *baseline_rows])
        ],
    )
    rows = sorted(identify_languages(docs, model=model, wanted=["de"]).collect())[
        : len(cases)
    ]
    assert dict(zip(cases, (row.language for row in rows))) == cases
    assert [row.kept for row in rows] == [
        language == "de" for language in cases.values()
    ]


def test_models_every_declared_language_at_high_cardinality(spark):
    rng = random.Random(8)
    # Synthetic languages, each with one document and its own vocabulary.
    tags = ["q" + "".join(letters) for letters in product(ascii_lowercase, repeat=2)][
        :210
    ]
    texts = [
        " ".join("".join(rng.choices(ascii_lowercase, k=6)) for _ in range(30))
        for _ in tags
    ]
    docs = table(
        spark,
        [make_document(doc_id, *row) for doc_id, row in enumerate(zip(texts, tags))],
    )
    rows = sorted(identify_languages(docs).collect())
    assert [(row.language, row.kept) for row in rows] == [(tag, True) for tag in tags]


def test_extracts_language_from_html_attribute_or_meta_tag(spark):
    pages = {
        "<!doctype html><HTML class=a\nLANG='de-AT'>": "de-AT",
        '<html><meta content="fr" http-equiv="Content-Language"><p lang="es">': "fr",
        '<html data-lang="en"><p lang="es">': None,
        None: None,
    }
    assert (
        dict(
            create_texts_df(spark, pages)
            .select("text", markup_language(col("text")))
            .collect()
        )
        == pages
    )


def test_detected_languages_mostly_match_declared_languages(spark, small_data):
    pages_pdf = plans.page_languages(spark, small_data).toPandas()
    assert (
        len(pages_pdf) == 50
        and (pages_pdf.language == pages_pdf.declared).mean() > 0.95
    )
    assert plans.document_languages(spark, small_data).where("kept").count() == 200


def test_keeps_edge_case_rows_containing_letters(odd_documents, no_documents):
    for declared_col in ("lang", None):
        rows = assert_rows_preserved(
            identify_languages(odd_documents, declared_col=declared_col),
            ["language", "kept"],
        )
        assert Counter(row.doc_id for row in rows if row.kept and row.doc_id != -6) == {
            1: 3,
            5: 1,
            None: 1,
        }
        assert {
            (row.language, row.confidence) for row in rows if row.doc_id in (2, 3, 4)
        } == {("und", 0)}
    assert identify_languages(no_documents).collect() == []


@pytest.mark.usefixtures("without_broadcasts")
def test_projected_output_matches_full_output_without_shuffling_text(odd_documents):
    projected_df = identify_languages(odd_documents, keep=["doc_id", "a.b`c", "kept"])
    assert_text_not_shuffled(projected_df)
    expected = (
        tuple(row[name] for name in projected_df.columns)
        for row in identify_languages(odd_documents).collect()
    )
    assert Counter(map(tuple, projected_df.collect())) == Counter(expected)
