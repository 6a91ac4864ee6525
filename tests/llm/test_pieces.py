import os
import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from straphanger.llm import pieces, queries
from straphanger.llm.pieces import PieceCodec, StreamingViterbi
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    collect_by_doc_id,
    documents,
    create_edge_case_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def codec():
    return PieceCodec.load()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL)
    )


def reference_viterbi(vocabulary, data):
    """Run non-streaming Viterbi, storing the full best path at every byte offset."""
    best_paths = [(0, b"")]
    for end in range(1, len(data) + 1):
        candidates = [
            (best_paths[start][0] + piece[0], best_paths[start][1] + piece[1])
            for start in range(end)
            if (piece := vocabulary.get(data[start:end]))
        ]
        best_paths.append(max(candidates, key=lambda candidate: candidate[0]))
    return best_paths[-1][1]


@settings(deadline=None, derandomize=True)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(-4, -1)),
    st.text("ab", max_size=120),
)
def test_streaming_viterbi_matches_reference_including_ties(scores, text):
    scores = {"a": -2, "b": -2} | scores
    vocabulary = {
        piece.encode(): (score, f"{piece},".encode()) for piece, score in scores.items()
    }
    actual = b"".join(StreamingViterbi(vocabulary).commits(text.encode()))
    assert actual == reference_viterbi(vocabulary, text.encode())


@pytest.mark.parametrize(
    "text", [generate_text(0, 200), "a" * 20_000, " " * 20_000], ids=range(3)
)
def test_token_ids_are_emitted_incrementally(codec, text):
    chunks = list(codec.search.commits(text.encode()))
    assert len(chunks) > 100 and max(map(len, chunks)) < 4 * 100


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.text(min_size=1) | st.text("the ring\n▁é", min_size=1),
        min_size=1,
        max_size=4,
    )
)
def test_batch_encoding_matches_per_text_encoding_and_round_trips(
    codec, library, texts
):
    encoded = codec.encode(pa.array(texts))
    for text, ids in zip(texts, encoded.to_pylist()):
        packed = struct.pack(f"<{len(ids)}i", *ids)
        assert packed == b"".join(codec.search.commits(f" {text}".encode()))
        assert ids == library.encode(text) or "▁" in text
        assert library.decode(ids) == text
    assert codec.decode(encoded).to_pylist() == texts


def test_bpe_encoding_matches_sentencepiece(codec, library):
    rng = random.Random(0)
    tokens = [library.id_to_piece(n).replace("▁", " ") for n in range(len(library))]
    tokens += [" ", "  ", "\n", "𝔴"] * 2000
    texts = [
        "The train leaves the station at 8, and it is often full.",
        *tokens[: len(library)],
    ]
    texts += ["".join(rng.choices(tokens, k=8)) for _ in range(3000)]
    texts += [symbol * length for symbol in "a -=" for length in range(1, 80)]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def serialize_model(scores, merging=False):
    """Serialize a synthetic SentencePiece model to protobuf: BPE if ``merging``, else unigram."""

    def encode_field(number, payload):
        return bytes([number << 3 | 2, len(payload)]) + payload

    entries = [encode_field(1, b"<unk>") + b"\x18\x02"]
    entries += [
        encode_field(1, piece.encode()) + b"\x15" + struct.pack("<f", scores[piece])
        for piece in scores
    ]
    specs = encode_field(2, bytes([0x18, 2 if merging else 1])) + encode_field(
        3, encode_field(1, b"identity")
    )
    return b"".join(encode_field(1, entry) for entry in entries) + specs


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.dictionaries(st.text("aé", min_size=2, max_size=5), st.integers(-6, -1)),
    st.lists(st.text("aé", max_size=80), min_size=1, max_size=8),
)
def test_bpe_encoding_handles_tied_ranks_and_unreachable_pieces(ranks, texts):
    model = serialize_model({"▁": -9, "a": -9, "é": -9} | ranks, merging=True)
    expected = SentencePieceProcessor(model_proto=model).encode(texts)
    assert PieceCodec(model).encode(pa.array(texts)).to_pylist() == expected


def test_unigram_encoding_matches_sentencepiece():
    rng = random.Random(0)
    vocabulary = [
        "▁",
        "a",
        "b",
        "c",
        "▁a",
        "▁b",
        "ab",
        "bc",
        "ca",
        "abc",
        "▁ab",
        "cab",
        "bcab",
    ]
    model = serialize_model({piece: -rng.uniform(1, 9) for piece in vocabulary})
    texts = ["".join(rng.choices("aabbcc ", k=rng.randrange(40))) for _ in range(200)]
    expected = SentencePieceProcessor(model_proto=model).encode(texts)
    assert PieceCodec(model).encode(pa.array(texts)).to_pylist() == expected


def test_invalid_token_ids_decode_to_placeholders(spark):
    token_ids = [None, [], [1, 272, 2], [272, None, -5, 10**6], [3 + 0xFF]]
    df = spark.createDataFrame(
        list(enumerate(token_ids)), "doc_id long, token_ids array<int>"
    )
    expected = [None, "", "the", "the" + " ⁇ " * 3, "\N{REPLACEMENT CHARACTER}"]
    assert collect_by_doc_id(pieces.decode(df), "decoded") == dict(enumerate(expected))


def test_edge_case_rows_round_trip(spark):
    rows = pieces.decode(
        pieces.encode(create_edge_case_documents(spark, "token_ids", "decoded"))
    ).collect()
    assert_extra_columns_preserved(rows)
    assert all(row.decoded == row.text for row in rows)
    assert (
        collect_by_doc_id(rows, "token_ids")[1],
        collect_by_doc_id(rows, "token_ids")[2],
    ) == (None, [])
    verified_df = pieces.encode_and_verify(documents(spark, [None, "", "the"]))
    expected = [(0, None, None, True), (1, [], 0, True), (2, [272], 1, True)]
    assert sorted(verified_df.collect()) == expected
    assert pieces.encode_and_verify(documents(spark, [])).collect() == []


def test_encoded_documents_match_sentencepiece_and_round_trip(spark, data_dir, library):
    rows = queries.encode_documents(spark, data_dir).collect()
    assert set(collect_by_doc_id(rows, "round_trip").values()) == {True}
    texts = collect_by_doc_id(queries.read_table(spark, data_dir, "documents"), "text")
    assert collect_by_doc_id(rows, "token_ids") == {
        doc_id: library.encode(text) for doc_id, text in texts.items()
    }
