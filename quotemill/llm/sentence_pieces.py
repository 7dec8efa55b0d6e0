"""SentencePiece encoding and decoding with a weighted finite-state transducer.

A model is compiled into a normaliser, a lexicon of pieces with byte fallback, and weights.
Composing them with a text gives a lattice whose shortest path in the tropical semiring is the
encoding. In a unigram model, a piece's weight is its negated score. BPE scores are merge ranks and
are not additive, so an arc instead has infinite weight if the merges would not leave its piece next
to the previous one (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). For both
model types, the ids match those of the ``sentencepiece`` library.
"""

from functools import lru_cache
from itertools import pairwise
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import sentencepiece_model_pb2 as schema

from quotemill.llm.batches import broadcast_model, slice_by_size, with_streamed_columns
from quotemill.llm.words import (
    EncodingCache,
    to_byte_buffer,
    split_at_offsets,
    concat_runs,
)

_SPACE = "▁"
# Penalty that sentencepiece subtracts from the minimum score for an out-of-vocabulary character.
_UNKNOWN_PENALTY = 10
_IDS_PER_BATCH = 1 << 20

# Lexicon trie node: (prefix, weight of ending a piece here, child nodes).
_TrieNode = tuple[str, float, dict]


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Tokenize each text and add its piece ids as the ``ids`` column.

    Null or empty texts produce no ids, and long texts are not truncated. Ties between paths of
    equal weight go to the longer final piece. The result depends only on the text, so duplicate
    rows get the same ids and other columns may be null. Empty input gives empty output. An existing
    ``ids`` column is overwritten.

    Args:
        model_path: Path on the submitting machine to a BPE or unigram model with byte fallback.
            Models with a character map or user-defined pieces are rejected.
    """
    get_transducer = broadcast_model(
        docs.sparkSession, PieceTransducer, _read_model(model_path)
    )
    return with_streamed_columns(
        docs, lambda texts: [get_transducer().encode(texts)], "ids array<int>"
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` and add the text as the ``decoded`` column.

    This inverts :func:`encode_pieces`, except that a literal "▁" decodes to a space and the
    model may collapse spaces. A null or empty list decodes to an empty string. Control ids are
    skipped, and null or out-of-range ids decode to the unknown piece. Invalid UTF-8 becomes U+FFFD.
    """
    get_transducer = broadcast_model(
        df.sparkSession, PieceTransducer, _read_model(model_path)
    )

    def decode(ids: pa.Array) -> pa.Array:
        chunks = slice_by_size(
            pc.list_value_length(ids).fill_null(0).to_numpy(), _IDS_PER_BATCH
        )
        return pa.concat_arrays(
            [get_transducer().decode(ids[chunk]) for chunk in chunks]
        )

    return df.withColumn("decoded", arrow_udf(decode, "string")("ids"))


def encode_and_verify(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode like :func:`encode_pieces` and add ``round_trip``, true if the ids decode to the text.

    Encoding and decoding share one Python worker; chaining the two operators would need two.
    """
    get_transducer = broadcast_model(
        docs.sparkSession, PieceTransducer, _read_model(model_path)
    )

    def encode_and_verify_batch(texts: pa.Array) -> tuple:
        ids = get_transducer().encode(texts)
        return ids, pc.equal(get_transducer().decode(ids), texts.fill_null(""))

    return with_streamed_columns(
        docs, encode_and_verify_batch, "ids array<int>, round_trip boolean"
    )


class PieceTransducer:
    """A SentencePiece model compiled for encoding and decoding."""

    def __init__(self, model_bytes: bytes):
        model = schema.ModelProto.FromString(model_bytes)
        piece_types = schema.ModelProto.SentencePiece
        spec = model.normalizer_spec
        self._by_merges = model.trainer_spec.model_type == schema.TrainerSpec.BPE
        self._squeeze = spec.remove_extra_whitespaces
        self._lead = spec.add_dummy_prefix
        self._unknown = model.trainer_spec.unk_id
        self._ids = {}
        self._scores = {}
        self._byte_ids = {}
        surfaces = []
        for piece_id, entry in enumerate(model.pieces):
            surface = b""
            if entry.type == piece_types.NORMAL:
                self._ids[entry.piece], self._scores[entry.piece] = (
                    piece_id,
                    entry.score,
                )
                surface = entry.piece.replace(_SPACE, " ").encode()
            elif entry.type == piece_types.BYTE:
                surface = bytes.fromhex(entry.piece[3:5])
                self._byte_ids[surface[0]] = piece_id
            elif entry.type == piece_types.UNKNOWN:
                surface = model.trainer_spec.unk_surface.encode()
            surfaces.append(surface)
        self._surfaces = pa.array(surfaces, pa.binary())
        self._fallback_weight = _UNKNOWN_PENALTY - min(self._scores.values())
        self._lexicon = self._compile_lexicon()
        self._uncrossed = _find_splittable_byte_pairs(self._ids)
        self._merges = lru_cache(1 << 16)(self._merge_history)
        self._may_follow = lru_cache(1 << 19)(self._stay_apart)
        self._paths = EncodingCache(
            lambda segments: [self._path(s.decode(errors="replace")) for s in segments]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Split texts at positions that no piece can span, then encode and cache each segment."""
        data, offsets = to_byte_buffer(self._normalise(texts))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._uncrossed[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return concat_runs(
            self._paths(split_at_offsets(data, boundaries)),
            np.searchsorted(boundaries, offsets),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Convert piece ids back to text and strip the normaliser's dummy prefix, if any."""
        flat_ids = ids.flatten().fill_null(self._unknown).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)), flat_ids, self._unknown
        )
        offsets = np.cumsum([0, *pc.list_value_length(ids).fill_null(0).to_pylist()])
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(valid_ids)), b""
        )
        prefix = " " if self._lead else ""
        texts = [
            text.decode(errors="replace").removeprefix(prefix)
            for text in joined.to_pylist()
        ]
        return pa.array(texts, pa.string())

    def _normalise(self, texts: pa.Array) -> pa.Array:
        """Normalise spaces. The normaliser is deterministic, so composition is a string rewrite."""
        texts = texts.cast(pa.string()).fill_null("")
        if self._squeeze:
            texts = pc.replace_substring_regex(pc.utf8_ltrim(texts, " "), " +", " ")
            texts = pc.utf8_rtrim(texts, f" {_SPACE}")
        if self._lead:
            prefixed = pc.binary_join_element_wise("", texts, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        return pc.replace_substring(texts, " ", _SPACE)

    def _path(self, text: str) -> list[int]:
        """Return the piece ids on the lattice's shortest path, relaxing arcs from left to right.

        One state per position is enough: unigram weights do not depend on the previous piece, and
        under the BPE merge filter only one path of finite weight reaches each position.
        """
        states: list[tuple[float, str] | None] = [(0.0, ""), *[None] * len(text)]
        is_bpe = self._by_merges
        may_follow = self._may_follow
        for start, character in enumerate(text):
            cost, previous = states[start]
            end = start + 1
            node = self._lexicon.get(character) or self._fallback(character)
            while node:
                piece, weight, children = node
                if weight < inf and (
                    not states[end] and may_follow(previous, piece)
                    if is_bpe
                    else not states[end] or cost + weight < states[end][0]
                ):
                    states[end] = (cost + weight, piece)
                node = children.get(text[end : end + 1])
                end += 1
        ids, end = [], len(text)
        while end:
            _, piece = states[end]
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in reversed(piece.encode()))
            end -= len(piece)
        return ids[::-1]

    def _fallback(self, character: str) -> _TrieNode:
        return character, self._fallback_weight, {}

    def _compile_lexicon(self) -> dict[str, _TrieNode]:
        """Build a character trie of the pieces and return the root's children."""
        root: dict[str, _TrieNode] = {}
        for piece in self._ids:
            children = root
            for end, character in enumerate(piece, start=1):
                default_weight = inf if end > 1 else self._fallback_weight
                node = (
                    piece[:end],
                    -self._scores.get(piece[:end], -default_weight),
                    {},
                )
                _, _, children = children.setdefault(character, node)
        return root

    def _merge_history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return a piece's first and last symbol before each BPE merge, with that merge's score."""
        symbols, history = list(piece), []
        while True:
            scores = [
                self._scores.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=-inf)
            history.append((symbols[0], symbols[-1], best_score))
            if best_score == -inf:
                return history
            idx = scores.index(best_score)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE builds both pieces without merging across their boundary.

        Merges apply in descending score order, with ties going to the leftmost pair.
        """
        right_merges = self._merges(right)
        if right_merges[-1][0] != right or not left:
            return right_merges[-1][0] == right
        left_merges = self._merges(left)
        left_idx = 0
        right_idx = 0
        while True:
            (_, last, left_score), (first, _, right_score) = (
                left_merges[left_idx],
                right_merges[right_idx],
            )
            boundary_score = self._scores.get(last + first, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            if left_score >= right_score:
                left_idx += 1
            else:
                right_idx += 1


def _read_model(path: str) -> bytes:
    model_bytes = Path(path).read_bytes()
    model = schema.ModelProto.FromString(model_bytes)
    trainer = model.trainer_spec
    normaliser = model.normalizer_spec
    piece_types = model.SentencePiece
    if (
        trainer.model_type not in (trainer.BPE, trainer.UNIGRAM)
        or not (trainer.byte_fallback and normaliser.escape_whitespaces)
        or trainer.treat_whitespace_as_suffix
        or normaliser.precompiled_charsmap
        or any(
            piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for piece in model.pieces
        )
    ):
        raise ValueError(f"{path} uses a SentencePiece feature that is not supported")
    return model_bytes


def _find_splittable_byte_pairs(pieces: dict[str, int]) -> np.ndarray:
    """Return a mask of the byte pairs that never occur within a piece or a UTF-8 character."""
    is_splittable = np.ones((256, 256), bool)
    is_splittable[:, 0x80:0xC0] = False
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        is_splittable[pair] = False
    return is_splittable.ravel()
