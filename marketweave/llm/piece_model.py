"""Resolve SentencePiece segmentation across the chunk boundaries of a text.

The *state* at a boundary is the piece that covers the first character after it. A chunk's *transfer
matrix* has a weight for each pair of entry and exit states, and a text's segmentation is the
maximum-weight path through its chunks' matrices.

For a unigram model, the weight is the maximum sum of piece scores from one state up to the next.
BPE has no objective to maximise, but a sequence of pieces is a valid BPE encoding if and only if
re-encoding each adjacent pair leaves it unchanged. BPE weights are therefore 0 where that holds and
negative infinity otherwise, so exactly one path has finite weight.
"""

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
from sentencepiece import SentencePieceProcessor

# A piece's (start, end) offsets in a text. The range is empty if no piece can span the boundary.
State = tuple[int, int]

# Field numbers and enum values from the model file's protobuf schema.
_PIECE, _TRAINER_SPEC, _PIECE_TYPE, _MODEL_TYPE = 1, 2, 3, 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _USER_DEFINED, _UNUSED, _BYTE = 1, 4, 5, 6

# Appended to a serialized model to disable normalization: no character map, prefix or trimming.
_NO_NORMALIZATION = bytes.fromhex("1a06 1200 1800 2000")


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each top-level field of a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[pos : pos + size]
            pos += size


class SentencePieceModel:
    """A unigram or BPE model with byte fallback, and without user-defined or unused pieces."""

    def __init__(self, proto: bytes):
        self.processor = SentencePieceProcessor(model_proto=proto)
        self._bare = SentencePieceProcessor(model_proto=proto + _NO_NORMALIZATION)
        fields = list(_fields(proto))
        piece_types = [
            dict(_fields(value)).get(_PIECE_TYPE, _NORMAL)
            for n, value in fields
            if n == _PIECE
        ]
        trainer_spec = dict(
            _fields(b"".join(value for n, value in fields if n == _TRAINER_SPEC))
        )
        self._type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        is_lossless = _BYTE in piece_types and not {_USER_DEFINED, _UNUSED} & set(
            piece_types
        )
        if self._type not in (_UNIGRAM, _BPE) or not is_lossless:
            raise ValueError(f"expected: {SentencePieceModel.__doc__}")

        pieces = [
            self.processor.id_to_piece(piece_id) for piece_id in range(len(piece_types))
        ]
        is_normal = np.equal(piece_types, _NORMAL)
        self._ids = {
            pieces[piece_id]: piece_id
            for piece_id in np.flatnonzero(is_normal).tolist()
        }
        self._scores = np.array(
            [self.processor.get_score(piece_id) for piece_id in range(len(piece_types))]
        )
        self._widths = np.where(is_normal, [len(piece) for piece in pieces], 1)
        self._joined = {
            left + right for piece in self._ids for left, right in pairwise(piece)
        }
        self.longest = int(self._widths.max())

    def segment(self, normalized_text: str) -> np.ndarray:
        """Return the token ids of normalized text that starts and ends on piece boundaries."""
        return self._bare.encode_as_numpy(normalized_text)

    def states(self, text: str, boundary: int) -> list[State]:
        """Return the pieces that could cover ``text[boundary]``, or an empty span at either end."""
        if boundary in (0, len(text)):
            return [(boundary, boundary)]
        return [
            (start, end)
            for start in range(max(boundary - self.longest + 1, 0), boundary + 1)
            for end in range(boundary + 1, min(start + self.longest, len(text)) + 1)
            if end - start == 1 or text[start:end] in self._ids
        ]

    def transfer_matrix(
        self, text: str, entry_states: Sequence[State], exit_states: Sequence[State]
    ) -> np.ndarray:
        """Compute entry-to-exit weights, up to an additive constant shared by all paths.

        Every path splits between two characters that are never adjacent within a piece. The text
        between the first and last such split contributes equally to all states, so it is skipped.
        """
        interior = range(
            max(end for _, end in entry_states) + 1,
            min(start for start, _ in exit_states),
        )

        def find_first_split(positions: range) -> list[State]:
            splits = (
                pos for pos in positions if text[pos - 1 : pos + 1] not in self._joined
            )
            return next(([(pos, pos)] for pos in splits), [])

        if not (first_split := find_first_split(interior)):
            return self._weights(text, entry_states, exit_states)
        last_split = find_first_split(interior[::-1])
        return self._weights(text, entry_states, first_split) + self._weights(
            text, last_split, exit_states
        )

    def _weights(
        self, text: str, entry_states: Sequence[State], exit_states: Sequence[State]
    ) -> np.ndarray:
        segment = cache(self.segment)

        def encode_piece(piece: str) -> list[int]:
            return [self._ids[piece]] if piece in self._ids else segment(piece).tolist()

        @cache
        def is_stable_pair(left: str, right: str) -> bool:
            return segment(left + right).tolist() == encode_piece(left) + encode_piece(
                right
            )

        @cache
        def score_span(start: int, end: int) -> tuple[float, list[str]]:
            """Return the total piece score of ``text[start:end]`` and its first and last pieces."""
            ids = segment(text[start:end])
            if not len(ids):
                return 0.0, []
            first_width, last_width = self._widths[ids[[0, -1]]]
            return self._scores[ids].sum(), [
                text[start : start + first_width],
                text[end - last_width : end],
            ]

        def compute_weight(entry_state: State, exit_state: State) -> float:
            score, edge_pieces = score_span(entry_state[1], exit_state[0])
            pieces = [text[slice(*entry_state)], *edge_pieces, text[slice(*exit_state)]]
            if self._type == _UNIGRAM:
                return score + self._scores[encode_piece(pieces[0])].sum()
            return (
                0.0
                if is_stable_pair(*pieces[:2]) and is_stable_pair(*pieces[-2:])
                else -np.inf
            )

        return np.array(
            [
                [compute_weight(entry_state, exit_state) for exit_state in exit_states]
                for entry_state in entry_states
            ]
        )


def max_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine the transfer matrices of two adjacent spans by max-plus multiplication."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def find_best_state_path(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the state at each boundary on the best path that starts and ends in state 0.

    The max-plus product is associative, so adjacent matrices are combined by tree reduction. As
    the recursion unwinds, each pair's entry and exit states determine its middle state.
    """
    if len(matrices) == 1:
        return [0, 0]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    outer_states = find_best_state_path(
        [*(max_plus_product(*pair) for pair in pairs), *matrices[2 * len(pairs) :]]
    )
    states = []
    for (left, right), (entry_state, exit_state) in zip(pairs, pairwise(outer_states)):
        states += [
            entry_state,
            int(np.argmax(left[entry_state] + right[:, exit_state])),
        ]
    return states + outer_states[len(pairs) :]
