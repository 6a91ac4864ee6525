"""SentencePiece encoding (via streaming Viterbi search) and decoding.

A text is encoded as its highest-scoring segmentation into vocabulary pieces. The search keeps
scores for a sliding window of boundaries, sized to the longest piece in bytes. Once the
backpointers from the whole window converge on an earlier boundary, the ids up to that boundary
are final and are emitted and released.

Unigram models score each piece by its log-probability. BPE models instead disallow transitions
that their merges cannot produce, leaving only the BPE segmentation.

All paths converge between two characters that are never adjacent within a piece. Texts are first
split into chunks at these points, so that repeated chunks can be served from a cache.
"""

import os
from collections import deque
from collections.abc import Iterator
from functools import cached_property
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from straphanger.llm.frames import unique_column_name, to_valid_utf8
from straphanger.llm.merge_order import MergeOrder, PredecessorCache
from straphanger.llm.tokens import sizes_to_offsets, concat_ranges
from straphanger.llm.workers import make_blockwise_udf

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 64 << 20

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_UNKNOWN_PENALTY = 10.0
# Sum scores as integers so that tie-breaking does not depend on a chunk's position in the text.
_SCORE_SCALE = 1 << 24
_CHUNK_CACHE_SIZE = 1 << 19
_MAX_CACHED_LENGTH = 64
_BLOCK_SIZE = 1 << 20

# A piece's length, score and ids, plus its valid predecessors for BPE models.
_Piece = tuple[int, int, bytes, PredecessorCache | None]
# For each boundary after the last commit, the piece that leads to it.
_Backpointers = list[_Piece]


def _pack_piece_id(piece_id: int) -> bytes:
    return piece_id.to_bytes(4, "little")


def _is_utf8_start_byte(byte: int | np.ndarray) -> bool | np.ndarray:
    return byte & 0xC0 != 0x80


def _find_convergence_point(backpointers: _Backpointers, width: int) -> int:
    """Return the latest boundary shared by all paths to the last ``width`` boundaries."""
    heads = set(range(len(backpointers) - width + 1, len(backpointers) + 1))
    while len(heads) > 1:
        latest = max(heads)
        heads.remove(latest)
        heads.add(latest - backpointers[latest - 1][0])
    return heads.pop()


def _commit_path(backpointers: _Backpointers, boundary: int) -> bytes:
    """Return the ids on the path to ``boundary`` and drop the backpointers up to it."""
    ids, pos = [], boundary
    while pos:
        length, _, piece_ids, _ = backpointers[pos - 1]
        ids.append(piece_ids)
        pos -= length
    del backpointers[:boundary]
    return b"".join(reversed(ids))


class _State(dict):
    """Automaton state for the longest suffix of the input that is a prefix of some piece.

    Maps each byte to the next state. ``endings`` lists the pieces that end here, longest first.
    """

    __slots__ = ("_text", "_states", "endings")

    def __init__(
        self, text: bytes, states: dict[bytes, "_State"], pieces: dict[bytes, _Piece]
    ):
        self._text, self._states = text, states
        self.endings = tuple(
            pieces[text[i:]] for i in range(len(text)) if text[i:] in pieces
        )

    def __missing__(self, byte: int) -> "_State":
        text = self._text + bytes([byte])
        while text not in self._states:
            text = text[1:]
        return self.setdefault(byte, self._states[text])


class StreamingViterbi:
    """Finds the best segmentation of bytes, given ``(score, ids)`` for each piece and single byte.

    With ``merges``, a piece extends a path only if it may follow that path's last piece.
    """

    def __init__(
        self, pieces: dict[bytes, tuple[int, bytes]], merges: MergeOrder | None = None
    ):
        entries = {
            text: (len(text), score, ids, merges.predecessors(ids) if merges else None)
            for text, (score, ids) in pieces.items()
        }
        states = {}
        for prefix in {text[:end] for text in pieces for end in range(len(text) + 1)}:
            states[prefix] = _State(prefix, states, entries)
        self._start = states[b""]
        self._width = max(map(len, pieces))

    def commits(self, data: bytes) -> Iterator[bytes]:
        """Yield runs of packed ids as they become final. Ties prefer the longer last piece."""
        # The window holds the score and the last ids of the best path to each recent boundary.
        window = deque([(0, b"")], self._width)
        backpointers = []
        state = self._start
        start = 0
        end = 2 * self._width
        while True:
            for byte in data[start:end]:
                state, best = state[byte], None
                for piece in state.endings:
                    length, score, ids, may_follow = piece
                    path_score, prev_ids = window[-length]
                    if may_follow is None:
                        if best is None or path_score + score > best[0]:
                            best = (path_score + score, ids)
                            best_piece = piece
                    elif may_follow[prev_ids]:
                        # BPE allows only one path to each boundary, so stop at the first match.
                        best, best_piece = (path_score, ids), piece
                        break
                window.append(best)
                backpointers.append(best_piece)
            if end >= len(data):
                break
            yield _commit_path(
                backpointers, _find_convergence_point(backpointers, self._width)
            )
            # Back off convergence checks while paths diverge, to keep the running time linear.
            start = end
            end = end + max(len(backpointers), self._width)
        yield _commit_path(backpointers, len(backpointers))


class PieceCodec:
    """Batch encoder and decoder for a SentencePiece model."""

    def __init__(self, model: bytes):
        self._model = model
        self._vocabulary = SentencePieceProcessor(model_proto=model)
        probe = self._vocabulary.normalize("a  b")
        self._adds_space = probe.startswith(_SPACE_MARK)
        self._normaliser = SentencePieceNormalizer(
            model_proto=model,
            add_dummy_prefix=self._adds_space,
            remove_extra_whitespaces=_SPACE_MARK * 2 not in probe,
            escape_whitespaces=False,
        )
        self._cache: dict[bytes, bytes] = {}

    def __reduce__(self):
        return PieceCodec, (self._model,)

    @classmethod
    def load(cls, path: str | None = None) -> "PieceCodec":
        """Load a model file, defaulting to ``DEFAULT_MODEL`` under ``TOKENIZER_DIR``."""
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
        if file.stat().st_size > MAX_MODEL_BYTES:
            raise ValueError(f"{file} is too large to send to the executors")
        return cls(file.read_bytes())

    @cached_property
    def _scores(self) -> dict[int, float]:
        """Scores by piece id, excluding control, unknown, unused and byte pieces."""
        vocab = self._vocabulary
        special_checks = (
            vocab.is_control,
            vocab.is_unknown,
            vocab.is_unused,
            vocab.is_byte,
        )
        ids = (
            n
            for n in range(len(vocab))
            if not any(check(n) for check in special_checks)
        )
        return {n: vocab.get_score(n) for n in ids}

    @cached_property
    def pieces(self) -> dict[bytes, tuple[int, bytes]]:
        """The score and packed id of every piece, with fallbacks for out-of-vocabulary bytes."""
        vocab = self._vocabulary
        scores = self._scores
        pieces = {}
        unknown_score = round((min(scores.values()) - _UNKNOWN_PENALTY) * _SCORE_SCALE)
        for byte in range(256):
            fallback_id = vocab.piece_to_id(f"<0x{byte:02X}>")
            is_start_byte = _is_utf8_start_byte(byte)
            packed_id = (
                _pack_piece_id(fallback_id)
                if is_start_byte or vocab.is_byte(fallback_id)
                else b""
            )
            pieces[bytes([byte])] = unknown_score * is_start_byte, packed_id
        for n, score in scores.items():
            pieces[self._surface(n)] = round(score * _SCORE_SCALE), _pack_piece_id(n)
        return pieces

    def _surface(self, piece_id: int) -> bytes:
        vocab = self._vocabulary
        piece = self._vocabulary.id_to_piece(piece_id)
        if vocab.is_byte(piece_id):
            return bytes.fromhex(piece[3:5])
        if vocab.is_control(piece_id) or vocab.is_unknown(piece_id):
            return vocab.decode([piece_id]).encode()
        return piece.replace(_SPACE_MARK, " ").encode()

    @cached_property
    def _surfaces(self) -> pa.Array:
        return pa.array(map(self._surface, range(len(self._vocabulary))), pa.binary())

    @cached_property
    def search(self) -> StreamingViterbi:
        """The model's Viterbi search. All-integer scores are merge ranks and indicate BPE."""
        if not all(score.is_integer() for score in self._scores.values()):
            return StreamingViterbi(self.pieces)
        ranked = {
            _pack_piece_id(n): (self._surface(n).decode(), rank)
            for n, rank in self._scores.items()
        }
        return StreamingViterbi(self.pieces, MergeOrder(ranked))

    @cached_property
    def _separable(self) -> np.ndarray:
        """Mask of byte pairs that never occur inside a piece or character, so are safe to split."""
        table = _is_utf8_start_byte(np.arange(1 << 16))
        table[
            [a << 8 | b for piece in self.pieces for a, b in zip(piece, piece[1:])]
        ] = False
        return table

    def _searched(self, chunk: bytes) -> bytes:
        ids = b"".join(self.search.commits(chunk))
        if len(self._cache) >= _CHUNK_CACHE_SIZE:
            # Frequent chunks tend to be cached early, so evict the newer half.
            for _ in range(_CHUNK_CACHE_SIZE // 2):
                self._cache.popitem()
        if len(chunk) <= _MAX_CACHED_LENGTH:
            self._cache[chunk] = ids
        return ids

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        normalised = [
            self._normaliser.normalize(text or "").encode()
            for text in texts.to_pylist()
        ]
        text_offsets = sizes_to_offsets(np.fromiter(map(len, normalised), np.int64))
        data = np.frombuffer(b"".join(normalised), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)

        buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(chunk_offsets) - 1, buffers
        )
        chunks = chunks.dictionary_encode()
        unique_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
        encoded = [
            self._cache.get(chunk) or self._searched(chunk) for chunk in unique_chunks
        ]

        sizes = np.fromiter(map(len, encoded), np.int64) // 4
        indices = chunks.indices.to_numpy()
        ids = np.frombuffer(b"".join(encoded), "<i4")[
            concat_ranges(sizes_to_offsets(sizes)[indices], sizes[indices])
        ]
        offsets = sizes_to_offsets(sizes[indices])[
            np.searchsorted(chunk_offsets, text_offsets)
        ].astype(np.int32)
        return pa.ListArray.from_arrays(offsets, ids, mask=texts.is_null())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._vocabulary.unk_id()
        )
        offsets = sizes_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        ).astype(np.int32)
        parts = pa.ListArray.from_arrays(
            offsets, self._surfaces.take(ids), mask=id_lists.is_null()
        )
        dummy_prefix = b" " if self._adds_space else b""
        texts = [
            (
                None
                if data is None
                else data.removeprefix(dummy_prefix).decode(errors="replace")
            )
            for data in pc.binary_join(parts, b"").to_pylist()
        ]
        return pa.array(texts, pa.string())

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``token_ids`` and ``n_tokens``, and whether decoding restores it."""
        ids = self.encode(texts)
        is_lossless = pc.equal(self.decode(ids), texts).fill_null(True)
        columns = {
            "token_ids": ids,
            "n_tokens": ids.value_lengths(),
            "round_trip": is_lossless,
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))


def encode(
    docs: DataFrame,
    model_path: str | None = None,
    text_column: str = "text",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Add the token ids of each row's full text, without a shuffle.

    Null text encodes to null and empty text to an empty array. Out-of-vocabulary characters use
    byte fallback, or the unknown id if the model has no byte pieces. The same applies to a literal
    U+2581 (the model's space marker), so it is not decoded as a space. User-defined symbols are
    treated as ordinary pieces. The model file only needs to exist on the driver.
    """
    spark = docs.sparkSession
    codec = spark.sparkContext.broadcast(PieceCodec.load(model_path))
    encode_udf = make_blockwise_udf(
        spark, lambda texts: codec.value.encode(texts), "array<int>", _BLOCK_SIZE
    )
    return docs.withColumn(ids_column, encode_udf(to_valid_utf8(text_column)))


def decode(
    df: DataFrame,
    model_path: str | None = None,
    ids_column: str = "token_ids",
    text_column: str = "decoded",
) -> DataFrame:
    """Add the text decoded from each row's token ids, in the model's normalised form.

    A null list decodes to null. Control ids produce no text, null and out-of-range ids decode to
    the unknown token, and invalid UTF-8 bytes become replacement characters.
    """
    spark = df.sparkSession
    codec = spark.sparkContext.broadcast(PieceCodec.load(model_path))
    decode_udf = make_blockwise_udf(
        spark, lambda id_lists: codec.value.decode(id_lists), "string"
    )
    return df.withColumn(text_column, decode_udf(F.col(ids_column)))


def encode_and_verify(
    docs: DataFrame,
    model_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode each row and return only its id, ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if the ids decode to exactly the input text. Null text has null ids and
    counts as a successful round trip.
    """
    spark = docs.sparkSession
    codec = spark.sparkContext.broadcast(PieceCodec.load(model_path))
    schema = "token_ids array<int>, n_tokens int, round_trip boolean"
    round_trip_udf = make_blockwise_udf(
        spark, lambda texts: codec.value.round_trip(texts), schema, _BLOCK_SIZE
    )
    name = unique_column_name(docs, "coded")
    return docs.withColumn(name, round_trip_udf(to_valid_utf8(text_column))).select(
        id_column, f"{name}.*"
    )
