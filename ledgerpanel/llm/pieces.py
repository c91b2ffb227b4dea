"""SentencePiece BPE encoding, using dynamic programming over prefixes, and decoding.

A piece sequence is the BPE encoding of its text if and only if every adjacent pair re-encodes to the same two pieces.
Each prefix therefore has exactly one possible last piece: the Aho-Corasick match ending there that is compatible with
the last piece of the preceding prefix. The ids are then recovered by backtracking.

The ``sentencepiece`` library is only used on the driver, to load the model file. The vocabulary is sent to executors
with their tasks. Each task encodes a distinct word once, and Arrow maps the result to all its occurrences.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache
from itertools import groupby, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerpanel.llm.blocks import map_blocks
from ledgerpanel.llm.corpus import select_text_columns
from ledgerpanel.llm.ragged import byte_strings, lengths_to_offsets, utf8_bytes
from ledgerpanel.settings import MIB

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_BLOCK_BYTES = 4 * MIB
_WORD_CACHE_SIZE = 300_000
_MAX_CACHED_WORD_CHARS = 40
_PAIR_CACHE_SIZE = 200_000
_ID_DTYPE = np.dtype("<i4")
# surrogateescape decodes each invalid byte to a surrogate, which is then mapped to one replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")
# A model is accepted only if our encoding of this text matches sentencepiece's. Any normalisation would change it.
_PROBE_TEXT = "  Unbelievably   ﬁne Ａ tokenization,\t1234 é\U000e0067\n "


def encode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenise each row, returning ``doc_id`` and ``ids`` without BOS or EOS. Null or empty text gives an empty list.

    ``model_path`` defaults to ``DEFAULT_MODEL`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    Duplicate rows and rows with a null id each get a result. Other columns are ignored. Empty input gives empty output.
    """
    codec = PieceCodec.load(model_path)

    def encode_batch(batch: pa.RecordBatch) -> list:
        return [batch["doc_id"], codec.encode(batch["text"])]

    return map_blocks(
        select_text_columns(docs),
        encode_batch,
        "doc_id long, ids array<int>",
        _BLOCK_BYTES,
    )


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    A null list is treated as empty. Null or out-of-vocabulary ids are decoded as the unknown piece.
    """
    codec = PieceCodec.load(model_path)
    ids = F.coalesce(F.col("ids").cast("array<long>"), F.array()).alias("ids")

    def decode_batch(batch: pa.RecordBatch) -> list:
        return [batch["doc_id"], codec.decode(batch["ids"])]

    return map_blocks(
        encoded.select(F.col("doc_id").cast("long"), ids),
        decode_batch,
        "doc_id long, text string",
    )


def round_trip(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Encode and decode in a single Python pass, returning the columns of :func:`encode` plus the ``decoded`` text."""
    codec = PieceCodec.load(model_path)

    def round_trip_batch(batch: pa.RecordBatch) -> list:
        ids = codec.encode(batch["text"])
        return [batch["doc_id"], ids, codec.decode(ids)]

    return map_blocks(
        select_text_columns(docs),
        round_trip_batch,
        "doc_id long, ids array<int>, decoded string",
        _BLOCK_BYTES,
    )


@dataclass(frozen=True)
class PieceCodec:
    """A BPE encoder and decoder with byte fallback. Pieces use plain spaces instead of the SentencePiece marker."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    unknown_id: int
    surfaces: list[bytes]

    @staticmethod
    def load(model_path: str | None = None) -> PieceCodec:
        path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        ids = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in normal_ids
        }
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]

        surfaces = {piece_id: piece.encode() for piece, piece_id in ids.items()}
        surfaces |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        scores = {piece: model.get_score(piece_id) for piece, piece_id in ids.items()}
        tables = (
            ids,
            scores,
            byte_ids,
            model.unk_id(),
            [surfaces.get(piece_id, b"") for piece_id in range(len(model))],
        )

        if PieceCodec(*tables).encode(pa.array([_PROBE_TEXT])).to_pylist() != [
            model.encode(_PROBE_TEXT)
        ]:
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and without normalisation"
            )
        return PieceCodec(*tables)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, word_offsets = _pretokenise(texts, self._can_cut)
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary.cast(pa.large_string()).to_pylist()
        word_cache = self._remembered
        packed = pa.array(
            [word_cache.get(word) or self._encode_word(word) for word in unique_words],
            pa.large_binary(),
        )
        data, byte_offsets = utf8_bytes(packed.take(dict_encoded.indices))
        return pa.ListArray.from_arrays(
            byte_offsets[word_offsets] // _ID_DTYPE.itemsize, data.view(_ID_DTYPE)
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        data, byte_offsets = utf8_bytes(self._surface_array.take(ids))
        id_offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        has_control_ids = (np.diff(byte_offsets) == 0).any()

        texts = []
        for start, end in pairwise(id_offsets.tolist()):
            # Control ids produce no output, but the bytes on either side must not combine into one character.
            runs = (
                self._runs(ids[start:end])
                if has_control_ids
                else [data[byte_offsets[start] : byte_offsets[end]]]
            )
            text = "".join(map(_decode_utf8, runs))
            first_id = next(
                (piece_id for piece_id in ids[start:end] if self.surfaces[piece_id]),
                None,
            )
            texts.append(
                text
                if first_id in (self.unknown_id, self.byte_ids[ord(" ")])
                else text.removeprefix(" ")
            )
        return texts

    def _runs(self, ids: np.ndarray) -> list[bytes]:
        return [
            b"".join(run)
            for _, run in groupby((self.surfaces[piece_id] for piece_id in ids), bool)
        ]

    def _encode_word(self, word: str) -> bytes:
        """Find the last piece of each prefix, then backtrack. Return the ids packed as 32-bit integers."""
        is_compatible = self._compatible
        # If no longer piece matches, a prefix's last piece is its last character.
        last_pieces = ["", *word]
        matched_position = -1
        for position, piece in self._automaton.iter(word):
            if position != matched_position:
                prev_piece = last_pieces[position + 1 - len(piece)]
                if is_compatible(prev_piece, piece):
                    last_pieces[position + 1], matched_position = piece, position

        reversed_ids, end = [], len(word)
        while end:
            piece = last_pieces[end]
            reversed_ids.append(
                self._packed.get(piece)
                or _pack_ids(self.byte_ids[byte] for byte in piece.encode())
            )
            end -= len(piece)
        packed = b"".join(reversed(reversed_ids))

        if len(word) <= _MAX_CACHED_WORD_CHARS:
            if len(self._remembered) >= _WORD_CACHE_SIZE:
                self._remembered.clear()
            self._remembered[word] = packed
        return packed

    @cached_property
    def _remembered(self) -> dict[str, bytes]:
        return {}

    @cached_property
    def _can_cut(self) -> np.ndarray:
        """Lookup table of splittable byte pairs: the second byte starts a character and no piece contains the pair."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        data, offsets = utf8_bytes(pa.array(self.ids))
        inner_positions = np.delete(np.arange(len(data)), offsets[:-1])
        can_split[data[inner_positions - 1], data[inner_positions]] = False
        return can_split

    @cached_property
    def _packed(self) -> dict[str, bytes]:
        return {piece: _pack_ids([piece_id]) for piece, piece_id in self.ids.items()}

    @cached_property
    def _surface_array(self) -> pa.Array:
        return pa.array(self.surfaces, pa.large_binary())

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1:
                automaton.add_word(piece, piece)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _compatible(self) -> Callable[[str, str], bool]:
        return make_pair_validator(self.scores)


def make_pair_validator(scores: dict[str, float]) -> Callable[[str, str], bool]:
    """Build a predicate that checks whether BPE preserves two adjacent pieces. An empty left piece marks a word start.

    The predicate replays the merges that build both pieces, highest score first and leftmost on ties, and returns
    False as soon as a merge across the boundary would take priority.
    """
    no_merge = -math.inf

    @cache
    def get_merge_history(piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, merge score) before each merge of the piece and for its final state."""
        symbols, steps = list(piece), []
        while True:
            merge_scores = [
                scores.get(left + right, no_merge) for left, right in pairwise(symbols)
            ]
            best_score = max(merge_scores, default=no_merge)
            steps.append((symbols[0], symbols[-1], best_score))
            if best_score == no_merge:
                return steps
            index = merge_scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    @lru_cache(_PAIR_CACHE_SIZE)
    def is_compatible(left: str, right: str) -> bool:
        is_reachable = get_merge_history(right)[-1][0] == right
        if not left or not is_reachable:
            return is_reachable
        left_steps = iter(get_merge_history(left))
        right_steps = iter(get_merge_history(right))
        (_, tail, left_score), (head, _, right_score) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_score = scores.get(tail + head, no_merge)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == no_merge:
                return True
            if left_score >= right_score:
                _, tail, left_score = next(left_steps)
            else:
                head, _, right_score = next(right_steps)

    return is_compatible


def _pretokenise(texts: pa.Array, can_split: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Prepend a space to each non-empty text and split it into words at boundaries that no piece can span."""
    data, offsets = utf8_bytes(pc.replace_substring(texts, _SPACE_MARK, " "))
    non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][non_empty], ord(" "))
    offsets = offsets + lengths_to_offsets(non_empty)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = can_split[data[:-1], data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return byte_strings(data, boundaries), np.searchsorted(boundaries, offsets)


def _pack_ids(ids) -> bytes:
    return b"".join(
        [piece_id.to_bytes(_ID_DTYPE.itemsize, "little") for piece_id in ids]
    )


def _decode_utf8(data: bytes | np.ndarray) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return str(data, "utf-8", "surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
