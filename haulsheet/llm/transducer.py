"""Compile a SentencePiece model file to weighted finite-state transducers.

The *normaliser* is deterministic and rewrites characters. The *lexicon* is a trie that consumes the
characters of a piece, emits its id and returns to the root; an out-of-vocabulary character has a
fallback arc that emits its bytes instead. Composing an input with both gives a lattice, and the
encoding is the shortest path through that lattice in the tropical (min-plus) semiring.

In a unigram model, a piece's weight is its negative log-probability. BPE scores are merge ranks, so
the encoding cannot be found by summing them. It is instead the unique path on which re-encoding any
two adjacent pieces yields the same two pieces (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). For BPE, the lattice is therefore composed with an acceptor whose state is the
previous piece, and whose arcs have weight zero for such pairs and infinity for all others.
"""

import io
import struct
from array import array
from codecs import utf_32_le_decode
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import heappop, heappush
from math import inf
from operator import add

import numpy as np
import pyarrow as pa

SPACE = "▁"
CACHED_WORDS = 500_000
CACHED_PAIRS = 200_000

# Enum values from the SentencePiece model format.
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6

_PAIR_SLOTS = 1 << 22
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def _pair_slots(code_points: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent code points to a slot in a table of size ``_PAIR_SLOTS``."""
    return (code_points[:-1] * 2053 + code_points[1:]) & (_PAIR_SLOTS - 1)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    stream = io.BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 128 else byte - 128 + (read_varint() << 7)

    while stream.tell() < len(message):
        number, wire_type = divmod(read_varint(), 8)
        yield number, (
            stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
            if wire_type
            else read_varint()
        )


@dataclass(frozen=True)
class Normaliser:
    """Applies longest-match replacements from a double-array trie, then the whitespace rules."""

    arcs: array
    outputs: bytes
    add_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def compile(cls, spec: dict) -> "Normaliser":
        table = spec.get(2, b"")
        end = 4 + int.from_bytes(table[:4], "little")
        return cls(
            array("I", table[4:end]),
            table[end:],
            spec.get(3, 1) > 0,
            spec.get(4, 1) > 0,
        )

    def _rewrite(self, data: bytes) -> Iterator[bytes]:
        def get_offset(arc: int) -> int:
            return arc >> 10 << (8 if arc & 0x200 else 0)

        start = 0
        while start < len(data):
            state = get_offset(self.arcs[0])
            end = start + 1
            output = data[start : start + 1]
            for i in range(start, len(data)):
                arc = self.arcs[state ^ data[i]]
                if arc & 0x800000FF != data[i]:
                    break
                state ^= data[i] ^ get_offset(arc)
                if arc & 0x100:
                    out_start = self.arcs[state] & 0x7FFFFFFF
                    end = i + 1
                    output = self.outputs[out_start : self.outputs.index(0, out_start)]
            yield output
            start = end

    def __call__(self, text: str) -> str:
        prefix = SPACE if self.add_prefix and text else ""
        if self.arcs:
            text = b"".join(self._rewrite(text.encode())).decode()
        if self.squeeze_spaces:
            return (prefix + SPACE.join(filter(None, text.split(" ")))).rstrip(SPACE)
        return prefix + text.replace(" ", SPACE)


class Transducer:
    """Encodes and decodes text using a model's normaliser, lexicon and byte fallback."""

    def __init__(self, model: bytes):
        fields = list(_parse_protobuf_fields(model))
        trainer_spec, normaliser_spec = (
            dict(_parse_protobuf_fields(dict(fields).get(number, b"")))
            for number in (2, 3)
        )
        pieces = [
            dict(_parse_protobuf_fields(value))
            for number, value in fields
            if number == 1
        ]
        piece_types = [piece.get(3, _NORMAL) for piece in pieces]
        if trainer_spec.get(3, _UNIGRAM) not in (_UNIGRAM, _BPE):
            raise ValueError("Only unigram and BPE models are supported")
        if trainer_spec.get(24) or not normaliser_spec.get(5, 1):
            raise ValueError(
                f"Only models that put {SPACE} before their words are supported"
            )
        if not {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}.issuperset(piece_types):
            raise ValueError(
                "Models with user-defined or unused pieces are not supported"
            )
        self.normaliser = Normaliser.compile(normaliser_spec)
        self.is_bpe = trainer_spec.get(3) == _BPE
        self.unknown_id = piece_types.index(_UNKNOWN)
        self.scores = {}
        self.byte_ids = {}
        self.lexicon = {}
        self.surfaces = np.full(len(pieces), b"", object)
        self.surfaces[self.unknown_id] = trainer_spec.get(44, " ⁇ ".encode())
        for piece_id, (piece, piece_type) in enumerate(zip(pieces, piece_types)):
            if piece_type == _NORMAL:
                self._add(
                    piece[1].decode(),
                    piece_id,
                    *struct.unpack("<f", piece.get(2, bytes(4))),
                )
            elif piece_type == _BYTE:
                byte = int(piece[1][1:-1], 16)
                self.byte_ids[byte], self.surfaces[piece_id] = piece_id, bytes([byte])
        self.fallback_weight = 0 if self.is_bpe else 10 - min(self.scores.values())

    def _add(self, piece: str, piece_id: int, score: float) -> None:
        state = self.lexicon
        for character in piece:
            state = state.setdefault(character, {})
        state[None] = (
            0 if self.is_bpe else -score,
            piece,
            array("i", [piece_id]).tobytes(),
        )
        self.scores[piece] = score
        self.surfaces[piece_id] = piece.replace(SPACE, " ").encode()

    def _may_follow(self, prev_piece: str, piece: str) -> bool:
        """Return whether BPE-encoding the concatenation of two pieces yields the same pieces."""
        symbols = list(prev_piece + piece)
        while len(symbols) > 1:
            scores = [
                self.scores.get(pair, -inf) for pair in map(add, symbols, symbols[1:])
            ]
            if (best_score := max(scores)) == -inf:
                break
            i = scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols == ([prev_piece, piece] if prev_piece else [piece])

    def _shortest_path(
        self, word: str, is_valid_pair: Callable[[str, str], bool] | None
    ) -> bytes:
        """Find the shortest path with Dijkstra's algorithm and return its ids as packed int32.

        The composition is expanded lazily, only at settled states. In BPE, at most one path reaches
        each position with finite weight, so the position alone identifies the state. Ties in weight
        are broken in favour of the furthest position.
        """
        settled, queue = {}, []
        weight, position, piece = 0, 0, ""
        while position < len(word):
            state = self.lexicon
            if None not in state.get(word[position], ()):
                ids = [self.byte_ids.get(byte) for byte in word[position].encode()]
                ids = ids if self.byte_ids else [self.unknown_id]
                arc = (self.fallback_weight, word[position], array("i", ids).tobytes())
                heappush(queue, (weight + arc[0], ~position, position, piece, arc))
            for i in range(position, len(word)):
                if (state := state.get(word[i])) is None:
                    break
                if arc := state.get(None):
                    heappush(queue, (weight + arc[0], ~i, position, piece, arc))
            while True:
                weight, neg_end, start, prev_piece, (_, piece, ids) = heappop(queue)
                if -neg_end not in settled and (
                    not is_valid_pair or is_valid_pair(prev_piece, piece)
                ):
                    break
            position = -neg_end
            settled[position] = (start, ids)
        path = []
        while position:
            position, ids = settled[position]
            path.append(ids)
        return b"".join(path[::-1])

    def _merge_unknown(self, ids: np.ndarray) -> np.ndarray:
        """Collapse consecutive unknown ids into one, for models without byte fallback."""
        is_unknown = ids == self.unknown_id
        return np.delete(ids, np.flatnonzero(is_unknown[1:] & is_unknown[:-1]))

    def encoder(self) -> Callable[[list[str]], list[np.ndarray]]:
        """Return a function that encodes texts to token ids, with its own bounded LRU caches.

        Where two characters are never adjacent within a piece, every path goes through the lexicon
        root. Texts are split into words at these boundaries, and each word's encoding is cached.
        """
        pair_in_vocab = np.zeros(_PAIR_SLOTS, bool)
        pair_in_vocab[_pair_slots(_code_points("\0".join(self.scores)))] = True
        is_valid_pair = (
            lru_cache(CACHED_PAIRS)(self._may_follow) if self.is_bpe else None
        )
        encode_word = lru_cache(CACHED_WORDS)(
            lambda word: self._shortest_path(word, is_valid_pair)
        )

        def encode(texts: list[str]) -> list[np.ndarray]:
            texts = list(map(self.normaliser, texts))
            code_points = _code_points("".join(texts))
            text_offsets = np.cumsum([0, *map(len, texts)])
            is_boundary = np.ones(len(code_points) + 1, bool)
            is_boundary[1:-1] = ~pair_in_vocab.take(_pair_slots(code_points))
            is_boundary[text_offsets] = True
            boundaries = np.flatnonzero(is_boundary)
            buffers = [
                None,
                pa.py_buffer(code_points.itemsize * boundaries),
                pa.py_buffer(code_points),
            ]
            words = pa.Array.from_buffers(
                pa.large_binary(), len(boundaries) - 1, buffers
            )
            words = words.dictionary_encode()
            unique_words = map(
                utf_32_le_decode, words.dictionary.to_numpy(zero_copy_only=False)
            )
            encoded_words = pa.array(
                [encode_word(word) for word, _ in unique_words], pa.large_binary()
            )
            _, offsets, ids = encoded_words.take(words.indices).buffers()
            starts = (
                np.frombuffer(offsets, np.int64)[
                    np.searchsorted(boundaries, text_offsets)
                ]
                // 4
            )
            encoded = np.split(np.frombuffer(ids, np.int32), starts)[1:-1]
            return encoded if self.byte_ids else list(map(self._merge_unknown, encoded))

        return encode

    def decode(self, ids: np.ndarray) -> str:
        """Decode ids to text, skipping control ids and treating out-of-range ids as unknown."""
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id
        )
        data = b"".join(self.surfaces[valid_ids].tolist())
        first_id = next(
            (piece_id for piece_id in valid_ids if self.surfaces[piece_id]),
            self.unknown_id,
        )
        strip_prefix = self.normaliser.add_prefix or self.normaliser.squeeze_spaces
        if strip_prefix and first_id not in (
            self.unknown_id,
            self.byte_ids.get(ord(" ")),
        ):
            data = data.removeprefix(b" ")
        try:
            return data.decode()
        except UnicodeDecodeError:
            return data.decode(errors="surrogateescape").translate(
                _INVALID_BYTE_REPLACEMENTS
            )
