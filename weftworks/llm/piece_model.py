"""Vectorized encoding and decoding of Arrow batches with a SentencePiece model."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from weftworks.llm import arrays
from weftworks.llm.memo import EncodingCache
from weftworks.llm.viterbi import Segmenter
from weftworks.llm.words import to_code_points

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_CODE_POINTS = 0x110000
_PAIR_BITS = 20


class SentencePieceModel:
    """A unigram or BPE model. Uses ``sentencepiece`` only to parse the file and normalize text."""

    def __init__(self, path: str):
        self._serialized = Path(path).read_bytes()
        model = model_format.ModelProto.FromString(self._serialized)
        spec = model.trainer_spec
        piece_types = model.SentencePiece
        if spec.model_type not in (spec.UNIGRAM, spec.BPE):
            raise ValueError("Only unigram and BPE models are supported.")
        if any(
            piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for piece in model.pieces
        ):
            raise ValueError(
                "Models with user-defined or unused pieces are not supported."
            )

        piece_to_id = {}
        self._byte_ids = {}
        surfaces = [b""] * len(model.pieces)
        for index, piece in enumerate(model.pieces):
            if piece.type == piece_types.NORMAL:
                piece_to_id[piece.piece] = index
                surfaces[index] = piece.piece.replace(_SPACE_MARK, " ").encode()
            elif piece.type == piece_types.BYTE:
                surfaces[index] = bytes.fromhex(piece.piece[3:5])
                self._byte_ids[surfaces[index][0]] = index
            elif piece.type == piece_types.UNKNOWN:
                self._unknown_id, surfaces[index] = (
                    index,
                    model.trainer_spec.unk_surface.encode(),
                )
        self._surfaces = pa.array(surfaces, pa.binary())
        self._added_prefix = " " if model.normalizer_spec.add_dummy_prefix else ""

        scores = np.array([piece.score for piece in model.pieces])
        self._segmenter = Segmenter(piece_to_id, scores, spec.model_type == spec.BPE)
        self._is_piece = np.zeros(_CODE_POINTS, bool)
        self._is_piece[[ord(piece) for piece in piece_to_id if len(piece) == 1]] = True
        self._is_pair_in_piece = np.zeros(1 << _PAIR_BITS, bool)
        self._is_pair_in_piece[
            _hash_bigrams(to_code_points("\0".join(piece_to_id)))
        ] = True
        self._library = self._memo = None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token IDs, without BOS or EOS tokens. Nulls are treated as empty."""
        if self._memo is None:
            self._memo = EncodingCache(self.pieces)
        words, word_indices = self.pre_tokens(texts)
        return arrays.expand_indices(word_indices, self._memo.ids_of(words))

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
        """Pre-tokenize texts at boundaries that no piece spans.

        Return the distinct words, and each text as a list of indices into them.
        """
        if self._library is None:
            self._library = SentencePieceProcessor(model_proto=self._serialized)
        normalized = [self._library.normalize(text or "") for text in texts.to_pylist()]
        return arrays.dictionary_encode_lists(self._words(normalized))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text, replacing invalid UTF-8 with U+FFFD."""
        offsets = arrays.lengths_to_offsets(arrays.list_lengths(ids))
        surfaces = arrays.build_list_array(
            offsets, self._surfaces.take(ids.flatten()).fill_null(b"")
        )
        texts = (
            raw.decode(errors="replace")
            for raw in pc.binary_join(surfaces, b"").to_pylist()
        )
        return pa.array(
            (text.removeprefix(self._added_prefix) for text in texts), pa.string()
        )

    def _words(self, texts: list[str]) -> pa.ListArray:
        """Split texts between any two characters that are not adjacent in any vocabulary piece."""
        concatenated = "".join(texts)
        text_offsets = arrays.lengths_to_offsets([len(text) for text in texts])
        code_points = to_code_points(concatenated)
        is_piece = self._is_piece[code_points]
        continues_word = np.zeros(len(concatenated) + 1, bool)
        continues_word[1:-1] = self._is_pair_in_piece[_hash_bigrams(code_points)]
        continues_word[1:-1] &= is_piece[:-1] & is_piece[1:]
        if not self._byte_ids:
            # Without byte fallback, consecutive unknown characters form a single piece.
            continues_word[1:-1] |= ~is_piece[:-1] & ~is_piece[1:]
        continues_word[text_offsets] = False

        data = np.frombuffer(concatenated.encode() + b"\0", np.uint8)
        starts_word = data & 0xC0 != 0x80
        starts_word[starts_word] = ~continues_word
        words = arrays.pack_binary(np.flatnonzero(starts_word), data).view(pa.string())
        return arrays.build_list_array(
            np.searchsorted(np.flatnonzero(~continues_word), text_offsets), words
        )

    def pieces(self, words: np.ndarray) -> pa.ListArray:
        """Return the token IDs for each word produced by :meth:`pre_tokens`."""
        lengths = np.fromiter(map(len, words), np.int64)
        code_points = to_code_points("".join(words))
        word_starts = arrays.lengths_to_offsets(lengths)[:-1]
        is_known = self._is_piece[code_points[word_starts]]

        order = [np.flatnonzero(~is_known)]
        ids = [pa.array(map(self._fallback, words[~is_known]), pa.list_(pa.int32()))]
        for length in np.unique(lengths[is_known]):
            word_indices = np.flatnonzero(is_known & (lengths == length))
            pieces = self._segmenter.segment(
                code_points[word_starts[word_indices, None] + np.arange(length)]
            )
            offsets = arrays.lengths_to_offsets((pieces >= 0).sum(axis=1))
            order.append(word_indices)
            ids.append(arrays.build_list_array(offsets, pieces[pieces >= 0]))
        return pa.concat_arrays(ids).take(np.argsort(np.concatenate(order)))

    def _fallback(self, unknown_word: str) -> list[int]:
        if not self._byte_ids:
            return [self._unknown_id]
        return [self._byte_ids[byte] for byte in unknown_word.encode()]


def _hash_bigrams(code_points: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent code points. A collision only makes a pre-token longer than needed."""
    hashes = (code_points[:-1] * np.uint32(0x85EBCA6B) ^ code_points[1:]) * np.uint32(
        0x9E3779B1
    )
    return hashes >> (32 - _PAIR_BITS)
