"""Tests that sequence packing exactly round-trips the reference tokenizer's token IDs."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_df,
    prose,
    records,
    with_conflicting_columns,
)
from tillwatch.llm.packing import assemble_sequences, pack_documents
from tillwatch.llm.packing_plan import non_negative_least_squares, plan_layouts
from tillwatch.llm.queries import packed_pieces
from tillwatch.llm.tokens import TOKEN_TYPE, Encoder, default_tokenizer_path

EDGE_CASE_FRAGMENTS = [
    *"  \n\t'sa1.é\xa0\x85\u3000",
    "<word break>",
    "<word",
    " break>",
    "<|endoftext|>",
]


def reference_encoder(path):
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def ids_of():
    return reference_encoder(default_tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(default_tokenizer_path().read_text(encoding="utf-8"))


def sequence_lengths(pieces: list[dict], max_seq_len: int) -> list[int]:
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= max_seq_len
    )
    return list(lengths.values())


def test_packs_every_token_once_with_low_padding(spark, data_dir, documents, ids_of):
    pieces = records(packed_pieces(spark, data_dir), "start")
    tokens_by_doc = {
        row["doc_id"]: np.array([*ids_of(row["text"]), 0], TOKEN_TYPE)
        for row in documents
    }
    packed_counts = Counter()
    for piece in pieces:
        tokens, start = tokens_by_doc[piece["doc_id"]], piece["start"]
        assert (start, piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(tokens),
        )
        assert piece["ids_crc32"] == zlib.crc32(tokens[start : start + piece["length"]])
        packed_counts[piece["doc_id"]] += piece["length"]
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert np.mean(sequence_lengths(pieces, 1024)) > 0.98 * 1024


def test_edge_case_and_duplicate_rows_round_trip_through_sequences(spark, ids_of):
    texts = [*EDGE_CASE_TEXTS, "a <|endoftext|> b", prose(1, 5000)]
    rows = [(n, text, None) for n, text in enumerate(texts)] + [
        (None, "x", None),
        (3, "one", None),
    ]
    pieces_df = pack_documents(
        with_conflicting_columns(make_df(spark, rows), "ids", "length"), 50
    )
    sequences = records(assemble_sequences(pieces_df, 50), "sequence_id")
    actual = defaultdict(list)
    expected = defaultdict(list)
    for piece in (pieces := records(pieces_df, "start")):
        token_ids = np.frombuffer(sequences[piece["sequence_id"]]["ids"], TOKEN_TYPE)
        actual[piece["doc_id"]] += token_ids[piece["offset"] :][
            : piece["length"]
        ].tolist()
    for doc_id, text, _ in rows:
        expected[doc_id] += [*ids_of(text), 0]
    assert actual == expected
    assert sorted(sequence_lengths(pieces, 50)) == sorted(
        row["n_tokens"] for row in sequences
    )
    for row in sequences:
        assert len(row["ids"]) == 4 * (
            row["n_tokens"] if row["n_tokens"].bit_count() == 1 else 50
        )


def test_empty_table(spark):
    assert records(pack_documents(make_corpus(spark, []))) == []


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_fast_encoding_matches_reference_tokenizer(encoder, ids_of, texts):
    assert encoder(pa.array(["skipped", *texts])[1:]).to_pylist() == [
        *map(ids_of, texts)
    ]


def test_encoding_handles_very_long_whitespace_run(encoder, ids_of):
    text = "a" + " " * 1_100_000 + "\nb"
    assert encoder(pa.array([text])).to_pylist() == [ids_of(text)]


def test_non_default_tokenizer_matches_reference():
    path = default_tokenizer_path().with_name("word_bpe_49k.json")
    text = "Hello,  World"
    encoded = Encoder(path.read_text(encoding="utf-8"))(pa.array([text]))
    assert encoded.to_pylist() == [reference_encoder(path)(text)]


@pytest.mark.parametrize("seed", range(5))
def test_least_squares_solution_is_optimal(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.random((12, 40))
    target = rng.normal(1, 1, 12)
    solution = non_negative_least_squares(matrix, target)
    gradient = (target - matrix @ solution) @ matrix
    assert solution.min() >= 0 and gradient.max() < 1e-8
    assert np.allclose(gradient[solution > 0], 0)


@settings(deadline=None, max_examples=60)
@given(st.sampled_from([1, 2, 7, 64, 257, 1024]), st.data())
def test_plan_exactly_covers_any_length_histogram(max_seq_len, data):
    counts = st.integers(0, 9) | st.integers(0, 10**11)
    histogram = data.draw(
        st.dictionaries(st.integers(1, max_seq_len), counts, max_size=30)
    )
    packed_counts = Counter()
    for lengths, repeats in plan_layouts(histogram, max_seq_len):
        assert repeats > 0 and 0 < sum(lengths) <= max_seq_len
        for length in lengths:
            packed_counts[length] += repeats
    assert packed_counts == +Counter(histogram)


def test_plan_finds_exact_fit_missed_by_greedy_packing():
    assert plan_layouts({44: 10**9, 28: 2 * 10**9}, 100) == [((44, 28, 28), 10**9)]
