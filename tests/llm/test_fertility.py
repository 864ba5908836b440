"""All garbled texts in this module are synthetic test data."""

import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from signalsift.llm import plans
from signalsift.llm.fertility import evaluate_fertility, measure_fertility
from signalsift.llm.vocabularies import PIECE_BPE, tokeniser_loader
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    PROSE,
    make_document,
    table,
    create_texts_df,
)

GREEK = "το γρήγορο καφέ ζώο πηδά πάνω από τον σκύλο και μετά τρέχει μέσα στα χωράφια προς παλιό ποτάμι μας τώρα"
SYMBOL_CHARS = "#*$%&|<>@!"
BOX_DRAWING_CHARS = "".join(map(chr, range(0x2500, 0x2580)))


def reference_metrics(text, tokeniser):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    tokens = [token for word in words for token in tokeniser.encode(" " + word)]
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": len(
            {
                i + offset
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(5)
            }
        ),
        "n_tokens": len(tokens),
        "n_fallback": sum(tokeniser.is_fallback[token] for token in tokens),
        "token_entropy": -sum(
            n / len(tokens) * math.log2(n / len(tokens))
            for n in Counter(tokens).values()
        ),
    }


@pytest.mark.parametrize("vocabulary", [PIECE_BPE, "byte_bpe_multi_50k.tiktoken"])
def test_metrics_match_reference(spark, stored_rows, vocabulary):
    rng = random.Random(3)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n", "<𓀀>\t"], k=rng.randrange(25)))
        for _ in range(300)
    ]
    texts = [
        *random_texts,
        "a a a",
        "a a a",
        "a a a a",
        *(row["text"] for row in EDGE_CASE_ROWS + stored_rows[:150]),
    ]
    tokeniser = tokeniser_loader(vocabulary)()
    for row, text in zip(
        measure_fertility(create_texts_df(spark, texts), vocabulary).collect(),
        texts,
        strict=True,
    ):
        expected = reference_metrics(text or "", tokeniser)
        assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_measures_batches_without_words(spark):
    for texts, script in [
        ([None], "None"),
        (["42", " "], "None"),
        (["«Ωραία»"], "Greek"),
    ]:
        assert (
            measure_fertility(create_texts_df(spark, texts).coalesce(1)).first().script
            == script
        )


@pytest.mark.usefixtures("without_broadcasts")
def test_bands_are_computed_per_language_and_script(spark):
    rng = random.Random(4)
    samples = [("en", PROSE.split()), ("el", GREEK.split())] * 40
    baseline_docs = [
        make_document(doc_id, " ".join(rng.sample(words, 18)), lang)
        for doc_id, (lang, words) in enumerate(samples)
    ]
    garbled = " ".join("".join(rng.choices("qxzjkvw", k=6)) for _ in range(12))
    test_docs = [
        make_document(100, garbled),
        make_document(101, PROSE + " 𓀀𓀁"),
        make_document(102, GREEK, None),
        make_document(103, GREEK, "en"),
        make_document(
            104, " ".join(f"buy buy buy {word}" for word in sorted(set(PROSE.split())))
        ),
    ]
    rows = {
        row.doc_id: row
        for row in evaluate_fertility(table(spark, baseline_docs + test_docs)).collect()
    }
    assert {doc_id for doc_id, row in rows.items() if not row.kept} == {100, 101, 104}
    assert (
        rows[100].chars_per_token > rows[102].chars_per_token
        and "chars_per_token" in rows[100].out_of_band
    )
    assert (
        "fallback_share" in rows[101].out_of_band
        and "relative_entropy" in rows[104].out_of_band
    )


def test_duplicate_junk_texts_do_not_widen_bands(spark):
    rng = random.Random(5)
    baseline_texts = [" ".join(rng.sample(PROSE.split(), 18)) for _ in range(60)]
    # Synthetic keyword stuffing, in the same length bucket as the prose.
    junk_texts = [
        " ".join(f"{keyword} {keyword} {word}" for word in PROSE.split()[:7])
        for keyword in ("buy", "cheap")
    ]
    rows = sorted(
        evaluate_fertility(
            create_texts_df(spark, baseline_texts + junk_texts + junk_texts[:1] * 30)
        ).collect()
    )
    assert [row.kept for row in rows] == [True] * 60 + [False] * 32


def generate_junk_text(rng, characters):
    return " ".join("".join(rng.choices(characters, k=5)) for _ in range(80))


@pytest.mark.parametrize("count", [1, 40])
def test_rejects_texts_without_letters_regardless_of_count(spark, count):
    rng = random.Random(6)
    junk_texts = [
        generate_junk_text(rng, characters)
        for characters in (SYMBOL_CHARS, BOX_DRAWING_CHARS) * count
    ]
    prose_row, *junk_rows = sorted(
        evaluate_fertility(create_texts_df(spark, [PROSE, *junk_texts])).collect()
    )
    assert prose_row.kept and all(
        "script" in row.out_of_band and not (row.kept or row.base_failed)
        for row in junk_rows
    )


@pytest.mark.parametrize("vocabulary", [PIECE_BPE, "byte_bpe_multi_50k.tiktoken"])
def test_rejects_junk_when_script_has_too_few_samples_for_bands(spark, vocabulary):
    rng = random.Random(7)
    russian = "Быстрая бурая лиса прыгает через ленивую собаку, а потом бежит через поля к старой реке."
    # Synthetic mojibake: UTF-8 bytes decoded with three legacy encodings.
    mojibake = [
        russian.encode().decode(encoding, "replace")
        for encoding in ("cp1252", "cp437", "cp866")
    ]
    junk_texts = [
        *mojibake,
        *(
            generate_junk_text(rng, characters)
            for characters in (SYMBOL_CHARS + "a", BOX_DRAWING_CHARS + "a", "qxzjkvw")
        ),
    ]
    rows = sorted(
        evaluate_fertility(
            create_texts_df(spark, [PROSE, GREEK, russian, *junk_texts]), vocabulary
        ).collect()
    )
    assert [row.kept for row in rows] == [True] * 3 + [False] * 6 and not any(
        row.base_failed for row in rows
    )


def test_filter_results_agree_with_quality_labels(spark, medium_data):
    result_pdf = plans.fertility_quality(spark, medium_data).toPandas()
    assert list(result_pdf.base_failed) == list(
        (result_pdf.n_words < 10) | (5 * result_pdf.n_repeat_words > result_pdf.n_words)
    )
    assert not result_pdf.kept[result_pdf.base_failed].any()
    labelled_pdf = result_pdf[~result_pdf.base_failed].merge(
        pq.read_table(f"{medium_data}/labels.parquet").to_pandas()
    )
    pass_rates = labelled_pdf.groupby("quality").kept.mean()
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.7


def test_evaluates_every_edge_case_row(odd_documents, no_documents):
    result_counts = Counter(
        (row.doc_id, row.kept) for row in evaluate_fertility(odd_documents).collect()
    )
    assert result_counts == {
        (1, True): 3,
        (None, True): 1,
        **{(doc_id, False): 1 for doc_id in (2, 3, 4, 5, -6, None)},
    }
    assert evaluate_fertility(no_documents).collect() == []
