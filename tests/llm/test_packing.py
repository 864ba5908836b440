import os
import random
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from signalsift.llm import plans
from signalsift.llm.packing import optimal_boundaries, pack_batches, write_batches
from signalsift.llm.vocabularies import BYTE_BPE, PIECE_BPE, tokeniser_loader
from tests.llm.corpus import EDGE_CASE_ROWS, make_document, table


def count_padded_tokens(histogram, boundaries):
    return sum(
        count * min(edge for edge in boundaries if edge >= length)
        for length, count in histogram.items()
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**15), max_size=10
    ),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimise_padding(histogram, num_buckets):
    boundaries = optimal_boundaries(histogram, num_buckets)
    assert boundaries == sorted(set(boundaries)) and len(boundaries) <= num_buckets
    candidates = combinations(histogram, min(num_buckets - 1, len(histogram)))
    min_tokens = min(
        count_padded_tokens(histogram, [*candidate, max(histogram, default=0)])
        for candidate in candidates
    )
    assert count_padded_tokens(histogram, boundaries) == min_tokens


@pytest.mark.parametrize("vocabulary", [BYTE_BPE, PIECE_BPE])
def test_token_counts_match_reference_tokenisers(stored_rows, vocabulary):
    rng = random.Random(5)
    tokeniser = tokeniser_loader(vocabulary)()
    parts = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        " ",
        "the",
        "'s",
        "42",
        "é",
        "😀",
        "!",
        "▁",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(5_000)]
    texts += [row["text"] or "" for row in EDGE_CASE_ROWS + stored_rows[:100]]
    tokeniser_dir = os.environ["TOKENIZER_DIR"]
    if vocabulary == PIECE_BPE:
        encoded = sentencepiece.SentencePieceProcessor(
            model_file=f"{tokeniser_dir}/{vocabulary}"
        ).encode(texts)
    else:
        reference_tokeniser = tokenizers.Tokenizer.from_file(
            f"{tokeniser_dir}/byte_bpe_50k.json"
        )
        reference_tokeniser.encode_special_tokens = True
        encoded = [
            reference_tokeniser.encode(text, add_special_tokens=False) for text in texts
        ]
    assert list(tokeniser.count([text.encode() for text in texts])) == list(
        map(len, encoded)
    )


def test_large_texts_use_same_split_pattern_even_if_whitespace_only():
    tokeniser = tokeniser_loader(BYTE_BPE)()
    assert (
        tokeniser.encode(" it's  42é" * 60_000)
        == tokeniser.encode(" it's  42é") * 60_000
    )
    assert list(tokeniser.count([b"\n" * 2_000_000])) == [1_000_000]


def test_every_token_is_packed_once_into_full_batches_of_optimal_buckets(
    spark, medium_data, stored_rows
):
    packed_pdf = (
        plans.pack_documents(spark, medium_data)
        .toPandas()
        .sort_values(["batch_id", "slot"])
    )
    encode = tokeniser_loader(BYTE_BPE)().encode
    lengths = {row["doc_id"]: len(encode(row["text"])) + 1 for row in stored_rows}
    assert dict(packed_pdf.groupby("doc_id").n_tokens.sum()) == lengths
    assert (
        packed_pdf.token_start == 8192 * packed_pdf.piece
    ).all() and packed_pdf.piece.max() > 0
    histogram = Counter(packed_pdf.n_tokens)
    assert packed_pdf.padded_length.sum() == count_padded_tokens(
        histogram, optimal_boundaries(histogram, 16)
    )

    batches = packed_pdf.groupby("batch_id")
    assert (
        list(batches.groups) == list(range(len(batches)))
        and (batches.cumcount() == packed_pdf.slot).all()
    )
    assert (batches.bucket.nunique() == 1).all()
    free_slots = 65536 // batches.padded_length.first() - batches.size()
    assert (free_slots >= 0).all() and (
        free_slots[batches.bucket.first().duplicated(keep="last")] == 0
    ).all()


def test_packing_edge_case_rows_is_independent_of_partitioning(
    odd_documents, no_documents
):
    rows, repartitioned_rows = (
        pack_batches(docs, buckets=3, max_length=16, token_budget=40).collect()
        for docs in (odd_documents, odd_documents.repartition(3))
    )
    assert Counter(rows) == Counter(repartitioned_rows) and len(
        {(row.batch_id, row.slot) for row in rows}
    ) == len(rows)
    encode = tokeniser_loader(BYTE_BPE)().encode
    assert sum(row.n_tokens for row in rows) == sum(
        len(encode(row["text"] or "")) + 1 for row in EDGE_CASE_ROWS
    )
    assert pack_batches(no_documents).collect() == []
    with pytest.raises(ValueError, match="token budget"):
        pack_batches(odd_documents, max_length=16, token_budget=8)


def write_and_read_batches(docs, output_dir, **options):
    write_batches(docs, str(output_dir), **options)
    return pq.read_table(output_dir).sort_by("batch_id").to_pylist()


@pytest.mark.parametrize(
    ("vocabulary", "end_of_text"), [(BYTE_BPE, 50_256), (PIECE_BPE, 2)]
)
def test_written_batches_match_layout_and_contain_all_tokens(
    odd_documents, tmp_path, vocabulary, end_of_text
):
    options = {
        "vocabulary": vocabulary,
        "buckets": 2,
        "max_length": 500,
        "token_budget": 2_000,
    }
    layout = Counter()
    actual = Counter()
    expected = Counter()
    for batch in write_and_read_batches(odd_documents, tmp_path / "batches", **options):
        for slot, (sequence, input_ids) in enumerate(
            zip(batch["sequences"], batch["input_ids"], strict=True)
        ):
            assert input_ids[sequence["n_tokens"] :] == [end_of_text] * (
                batch["padded_length"] - sequence["n_tokens"]
            )
            layout[
                *sequence.values(),
                batch["bucket"],
                batch["padded_length"],
                batch["batch_id"],
                slot,
            ] += 1
            actual[
                sequence["id"],
                sequence["token_start"],
                *input_ids[: sequence["n_tokens"]],
            ] += 1
    assert layout == Counter(
        map(tuple, pack_batches(odd_documents, **options).collect())
    )

    tokeniser = tokeniser_loader(vocabulary)()
    for row in EDGE_CASE_ROWS:
        tokens = [
            *tokeniser.encode(tokeniser.lead.decode() + (row["text"] or "")),
            end_of_text,
        ]
        expected.update(
            (row["doc_id"], start, *tokens[start : start + 500])
            for start in range(0, len(tokens), 500)
        )
    assert actual == expected


def test_output_is_independent_of_input_order_when_id_and_length_tie(
    spark, no_documents, tmp_path
):
    rows = [make_document(None, letter) for letter in "abcdefgh"]
    options = {"max_length": 2, "token_budget": 6}
    batches = write_and_read_batches(
        table(spark, rows), tmp_path / "forward", **options
    )
    assert (
        batches
        == write_and_read_batches(
            table(spark, rows[::-1]), tmp_path / "backward", **options
        )
        and len(batches) == 3
    )
    assert write_and_read_batches(no_documents, tmp_path / "empty") == []
