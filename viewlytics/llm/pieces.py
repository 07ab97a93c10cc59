"""Vectorised SentencePiece BPE encoding and decoding.

The distinct words in a batch are stored in one flat symbol array. Each round merges the best-ranked
pair of every word at once, choosing the leftmost on ties, and drops words with no mergeable pairs.
The resulting token ids match those of the sentencepiece library.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, forall, when

from viewlytics.functions.text import named
from viewlytics.llm.arrays import expand_ranges, lengths_to_offsets
from viewlytics.llm.batches import (
    code_points,
    map_texts,
    slice_by_size,
    struct_array,
    text_bytes,
)
from viewlytics.llm.rows import with_struct_fields
from viewlytics.llm.words import SPACE

SPACE_MARK = "▁"
# Larger slices contain more duplicate words, and each distinct word is encoded only once.
SLICE_BYTES = 2**21
# Vectorised merging is quadratic in word length. Longer words use a heap with the same merge order.
MAX_VECTORIZED_WORD_LENGTH = 512
# Symbols per vectorised batch, sized to fit in the CPU cache.
VECTORIZED_BATCH_SYMBOLS = 2**16
_NO_PAIR = -1
_MAX_RANK = 2**30
_INVALID_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "�")


class PieceModel:
    """An array-backed SentencePiece BPE vocabulary with byte fallback.

    A symbol is a piece id, or ``-1 - code point`` for an out-of-vocabulary (OOV) character.
    """

    def __init__(
        self,
        pieces: dict[str, int],
        scores: np.ndarray,
        byte_ids: np.ndarray,
        surfaces: list[bytes],
        adds_prefix: bool,
    ):
        """Build lookup tables from normal piece ids, byte ids, and all scores and surface forms."""
        self.byte_ids = byte_ids
        self.adds_prefix = adds_prefix
        self.size = len(scores)
        # Surface forms by id, followed by the variants used for the first piece of a text.
        initial_surfaces = list(surfaces)
        for piece, piece_id in pieces.items():
            initial_surfaces[piece_id] = piece.removeprefix(
                " " * self.adds_prefix
            ).encode()
        self.surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())
        self.is_silent = np.array([not surface for surface in surfaces])

        char_ids = {
            ord(piece): piece_id
            for piece, piece_id in pieces.items()
            if len(piece) == 1
        }
        self.letter_ids = np.full(max(char_ids) + 2, -1, np.int32)
        self.letter_ids[list(char_ids)] = list(char_ids.values())
        # Whether a character can precede or follow another in a piece. The last entry is for OOV (-1).
        self.leads, self.follows = np.zeros((2, self.size + 1), bool)
        self.leads[[pieces[char] for piece in pieces for char in piece[:-1]]] = True
        self.follows[[pieces[char] for piece in pieces for char in piece[1:]]] = True

        merges = {
            pieces[piece[:split]] * self.size + pieces[piece[split:]]: piece_id
            for piece, piece_id in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in pieces and piece[split:] in pieces
        }
        self.pairs = pd.Index(list(merges), dtype=np.int64)
        self.merged = np.array([*merges.values(), _NO_PAIR], np.int32)
        # Equal scores get equal ranks. The low bits are reserved for a position to break ties.
        ranks = np.unique(-scores, return_inverse=True)[1]
        self.ranks = np.append(ranks, _MAX_RANK).astype(np.int64) << 32

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self.adds_prefix:
            prefixes = pc.if_else(pc.equal(texts, ""), "", " ")
            texts = pc.binary_join_element_wise(prefixes, texts, "")
        data, text_offsets = text_bytes(texts)
        is_space = data == SPACE
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[text_offsets] = True
        offsets = np.flatnonzero(is_word_start)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
        distinct = words.dictionary_encode()
        ids = self._encode_words(distinct.dictionary).take(distinct.indices)
        id_offsets = ids.offsets.take(np.searchsorted(offsets, text_offsets))
        return pa.ListArray.from_arrays(id_offsets, ids.values)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. All ids must be valid."""
        ids = id_lists.flatten().to_numpy()
        bounds = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        control_indices = np.flatnonzero(self.is_silent[ids])
        ids = np.delete(ids, control_indices)
        bounds = bounds - np.searchsorted(control_indices, bounds)
        ids[bounds[:-1][np.diff(bounds) > 0]] += self.size
        data, offsets = text_bytes(self.surfaces.take(ids))
        # A BOS or EOS token also terminates any partial UTF-8 sequence of byte pieces.
        split_points = np.union1d(
            bounds, control_indices - np.arange(len(control_indices))
        )
        buffers = [None, pa.py_buffer(offsets[split_points]), pa.py_buffer(data)]
        parts = pa.Array.from_buffers(pa.large_binary(), len(split_points) - 1, buffers)
        try:
            parts = parts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                part.decode(errors="surrogateescape") for part in parts.to_pylist()
            )
            parts = pa.array(
                [part.translate(_INVALID_BYTES) for part in escaped], pa.string()
            )
        part_offsets = np.searchsorted(split_points, bounds).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(part_offsets, parts), "")

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        char_codes = code_points(text_bytes(words)[0])
        word_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        symbols = self.letter_ids[np.minimum(char_codes, len(self.letter_ids) - 1)]
        # Split at boundaries that no piece can span, so text without spaces is also segmented.
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~(self.leads[symbols[:-1]] & self.follows[symbols[1:]])
        is_boundary[word_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        starts, lengths = bounds[:-1], np.diff(bounds)

        symbols = np.where(symbols < 0, -1 - char_codes, symbols)
        is_active = np.ones(len(symbols), bool)
        is_long = lengths > MAX_VECTORIZED_WORD_LENGTH
        short_indices = np.flatnonzero(~is_long & (lengths > 1))
        for batch in slice_by_size(lengths[short_indices], VECTORIZED_BATCH_SYMBOLS):
            self._merge_in_rounds(
                symbols,
                is_active,
                starts[short_indices[batch]],
                lengths[short_indices[batch]],
            )
        for start, end in zip(starts[is_long], bounds[1:][is_long]):
            self._merge_from_heap(symbols[start:end], is_active[start:end])

        ids, id_counts = self._spell_out(symbols[is_active])
        id_offsets = lengths_to_offsets(id_counts)[
            lengths_to_offsets(is_active)[word_offsets]
        ]
        return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids)

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.merged[
            self.pairs.get_indexer(left.astype(np.int64) * self.size + right)
        ]

    def _merge_in_rounds(
        self,
        result: np.ndarray,
        is_active: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        """Merge the given words in ``result`` in place, clearing ``is_active`` for removed symbols."""
        _, positions = expand_ranges(starts, lengths)
        symbols = result[positions]
        # The piece id produced by merging each symbol with the next.
        merges = self._merge_of(symbols, np.roll(symbols, -1))
        merges[lengths_to_offsets(lengths)[1:] - 1] = _NO_PAIR
        while len(lengths):
            bounds = lengths_to_offsets(lengths)
            best = np.minimum.reduceat(
                self.ranks[merges] | np.arange(len(merges)), bounds[:-1]
            )
            can_merge = best >> 32 < _MAX_RANK
            merge_idx = best[can_merge] & 0xFFFFFFFF
            result[positions[merge_idx]] = symbols[merge_idx] = merges[merge_idx]
            is_active[positions[merge_idx + 1]] = False

            merges[merge_idx] = _NO_PAIR
            prev_idx = merge_idx[merge_idx > bounds[:-1][can_merge]] - 1
            merges[prev_idx] = self._merge_of(symbols[prev_idx], symbols[prev_idx + 1])
            nonfinal_idx = merge_idx[merge_idx + 2 < bounds[1:][can_merge]]
            merges[nonfinal_idx] = self._merge_of(
                symbols[nonfinal_idx], symbols[nonfinal_idx + 2]
            )

            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[merge_idx + 1] = False
            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            merges = merges[keep_idx]
            positions = positions[keep_idx]
            lengths = lengths[can_merge] - 1

    def _merge_from_heap(self, result: np.ndarray, is_active: np.ndarray) -> None:
        """Apply the same merges as :meth:`_merge_in_rounds` to one long word, using a heap."""
        symbols, count = result.tolist(), len(result)
        prev_pos = list(range(-1, count))
        next_pos = list(range(1, count + 1))
        heap = []

        def push_candidate(pos: int) -> None:
            if pos >= 0 and next_pos[pos] < count:
                pair = symbols[pos] * self.size + symbols[next_pos[pos]]
                if pair in self.pairs:
                    piece_id = int(self.merged[self.pairs.get_loc(pair)])
                    heapq.heappush(
                        heap, (int(self.ranks[piece_id]), pos, pair, piece_id)
                    )

        for pos in range(count):
            push_candidate(pos)
        while heap:
            _, pos, pair, piece_id = heapq.heappop(heap)
            right = next_pos[pos]
            if (
                is_active[pos]
                and right < count
                and symbols[pos] * self.size + symbols[right] == pair
            ):
                symbols[pos], is_active[right] = piece_id, False
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        result[:] = symbols

    def _spell_out(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback to OOV characters and return the ids and the id count per symbol."""
        is_oov = symbols < 0
        char_codes = (-1 - symbols[is_oov]).astype("<u4")
        id_counts = np.ones(len(symbols), np.int64)
        id_counts[is_oov] += np.searchsorted(
            [0x80, 0x800, 0x10000], char_codes, "right"
        )
        ids = np.repeat(symbols, id_counts)
        utf8 = char_codes.tobytes().decode("utf-32-le").encode()
        ids[ids < 0] = self.byte_ids[np.frombuffer(utf8, np.uint8)]
        return ids, id_counts


def encode_texts(
    docs_df: DataFrame, model: PieceModel, text_column: str = "text"
) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full text, without BOS or EOS tokens.

    Null or empty text produces no ids. Rows are encoded independently, and ties between merges
    resolve to the leftmost pair, so duplicate rows get identical ids.
    """
    ids = map_texts(model.encode, "array<int>", text_column, slice_bytes=SLICE_BYTES)
    return docs_df.withColumn("ids", ids)


def decode_ids(
    docs_df: DataFrame, model: PieceModel, ids_column: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from the token ids.

    A null or empty list decodes to an empty string. BOS and EOS tokens are skipped, and each byte
    piece outside a valid UTF-8 sequence becomes U+FFFD. The result is null if any id is null or
    out of vocabulary.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for row_slice in slice_by_size(
                id_lists.value_lengths().to_numpy(), SLICE_BYTES // 4
            ):
                yield model.decode(id_lists[row_slice])

    ids = coalesce(named(ids_column), array().cast("array<int>"))
    is_valid = forall(ids, lambda x: x.isNotNull() & x.between(0, model.size - 1))
    valid_ids = when(is_valid, ids).otherwise(array()).cast("array<int>")
    return docs_df.withColumn(
        "decoded", when(is_valid, arrow_udf(decode, "string")(valid_ids))
    )


def round_trip(
    docs_df: DataFrame, model: PieceModel, text_column: str = "text"
) -> DataFrame:
    """Add ``ids`` and ``decoded`` like :func:`encode_texts` and :func:`decode_ids`, in one pass."""

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = model.encode(texts)
        return struct_array(ids=ids, decoded=model.decode(ids))

    result_type = "ids array<int>, decoded string"
    return with_struct_fields(
        docs_df,
        map_texts(encode_and_decode, result_type, text_column, slice_bytes=SLICE_BYTES),
    )
