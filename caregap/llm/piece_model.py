"""Parse a SentencePiece model file and convert it for the ``tokenizers`` library."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from tokenizers import (
    AddedToken,
    Regex,
    Tokenizer,
    decoders,
    models,
    normalizers,
    pre_tokenizers,
)

from caregap.errors import InputError

# The character that represents a space in SentencePiece pieces.
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

_UNKNOWN_TEXT = " \N{DOUBLE QUESTION MARK} "


class Algorithm(IntEnum):
    """The supported values of ``TrainerSpec.model_type``."""

    UNIGRAM = 1
    BPE = 2


class PieceType(IntEnum):
    """The values of ``SentencePiece.type``."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Its index in the vocabulary is its token id."""

    text: str
    score: float
    kind: PieceType


# Field numbers in SentencePiece's protobuf messages.
_MODEL_FIELDS = {1: "piece", 2: "trainer", 3: "normalizer"}
_PIECE_FIELDS = {1: "text", 2: "score", 3: "kind"}
_TRAINER_FIELDS = {
    3: "algorithm",
    24: "marker_as_suffix",
    35: "byte_fallback",
    44: "unknown_text",
}
_NORMALIZER_FIELDS = {
    2: "character_map",
    3: "adds_prefix",
    4: "squeezes_spaces",
    5: "marks_spaces",
}


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and settings of a SentencePiece model that control encoding and decoding."""

    pieces: tuple[Piece, ...]
    algorithm: Algorithm
    byte_fallback: bool
    unknown_text: str
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a unigram or BPE model that uses the standard word-initial space marker.

        Raises:
            InputError: The content is corrupt or the model type is unsupported.
        """
        try:
            fields = list(_parse_fields(content, _MODEL_FIELDS))
            trainer = dict(
                _parse_fields(dict(fields).get("trainer", b""), _TRAINER_FIELDS)
            )
            normalizer = dict(
                _parse_fields(dict(fields).get("normalizer", b""), _NORMALIZER_FIELDS)
            )
            pieces = tuple(
                _parse_piece(message) for name, message in fields if name == "piece"
            )
            algorithm = Algorithm(trainer.get("algorithm", Algorithm.UNIGRAM))
        except (LookupError, TypeError, ValueError, struct.error) as error:
            raise InputError(
                f"Not a unigram or BPE SentencePiece model: {error!r}"
            ) from error
        if PieceType.UNKNOWN not in {piece.kind for piece in pieces}:
            raise InputError("A SentencePiece model needs a piece for unknown text")
        if trainer.get("marker_as_suffix") or not normalizer.get("marks_spaces", True):
            raise InputError(
                "Only models that mark a space at the start of a word are supported"
            )
        return cls(
            pieces,
            algorithm,
            byte_fallback=bool(trainer.get("byte_fallback")),
            unknown_text=trainer.get("unknown_text", _UNKNOWN_TEXT.encode()).decode(),
            character_map=normalizer.get("character_map", b""),
            adds_prefix=bool(normalizer.get("adds_prefix", True)),
            squeezes_spaces=bool(normalizer.get("squeezes_spaces", True)),
        )

    def breaks(self) -> np.ndarray:
        """Return a mask of the byte pairs where normalized text can be split before encoding.

        Splitting is safe before common whitespace and punctuation, unless a piece spans the pair.
        """
        piece_texts = {piece.text.replace(SPACE_MARKER, " ") for piece in self.pieces}
        can_split = np.zeros((256, 256), bool)
        can_split[
            :,
            [
                ord(char)
                for char in " \n.,:;!?"
                if char in piece_texts or self.byte_fallback
            ],
        ] = True
        for text in piece_texts:
            for pair in pairwise(text.encode()):
                can_split[pair] = False
        can_split[SPACE_MARKER.encode()[-1]] &= can_split[ord(" ")]
        return can_split

    def normalizer(self) -> normalizers.Normalizer:
        """Build the full-text normalizer: map characters, remove extra spaces, prepend a space."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeezes_spaces:
            steps.append(normalizers.Replace(Regex(r"\A +| +\z| +(?= )"), ""))
        if self.adds_prefix:
            steps.append(normalizers.Prepend(" "))
        return normalizers.Sequence(steps)

    def encoder(self) -> Tokenizer:
        """Build a tokenizer for text that is already normalized."""
        steps = [pre_tokenizers.Metaspace(SPACE_MARKER, "never", split=False)]
        if self.algorithm == Algorithm.UNIGRAM and self.byte_fallback:
            # Otherwise tokenizers would match literal text such as "<0x41>" as a byte piece.
            steps.append(
                pre_tokenizers.Split(
                    Regex("<(?=0x[0-9A-F]{2}>)"), "merged_with_previous"
                )
            )
        tokenizer = Tokenizer(
            self._bpe() if self.algorithm == Algorithm.BPE else self._unigram()
        )
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(steps)
        symbols = [
            piece.text for piece in self.pieces if piece.kind == PieceType.USER_DEFINED
        ]
        tokenizer.add_tokens(
            [AddedToken(symbol, normalized=False) for symbol in symbols]
        )
        return tokenizer

    def decoder(self) -> decoders.Decoder:
        """Build a decoder that converts :meth:`surfaces` back into normalized text."""
        return decoders.Sequence(
            [decoders.Replace(SPACE_MARKER, " "), decoders.ByteFallback()]
        )

    def surfaces(self) -> list[str]:
        """Return the surface form of each token id. Control pieces map to the empty string."""
        overrides = {PieceType.CONTROL: "", PieceType.UNKNOWN: self.unknown_text}
        return [overrides.get(piece.kind, piece.text) for piece in self.pieces]

    @property
    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)

    def _unigram(self) -> models.Unigram:
        # Literal spaces never reach the model, so a space prefix stops a piece from matching.
        vocab = [
            (
                (
                    text
                    if kind
                    in (PieceType.NORMAL, PieceType.USER_DEFINED, PieceType.BYTE)
                    else f" {text}"
                ),
                score,
            )
            for text, score, kind in self.pieces
        ]
        return models.Unigram(vocab, self._unknown_id, self.byte_fallback)

    def _bpe(self) -> models.BPE:
        """Build a BPE model, deriving the merge list because the model file does not store one.

        Any two pieces that concatenate to another piece can merge, ranked by that piece's score.
        SentencePiece breaks ties from the left, which here means preferring the longest left part.
        """
        scores = {
            text: score for text, score, kind in self.pieces if kind == PieceType.NORMAL
        }
        merges = [
            (text[:split_at], text[split_at:])
            for text in scores
            for split_at in range(1, len(text))
            if text[:split_at] in scores and text[split_at:] in scores
        ]
        merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
        return models.BPE(
            {piece.text: token_id for token_id, piece in enumerate(self.pieces)},
            merges,
            unk_token=self.pieces[self._unknown_id].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_parse_fields(message, _PIECE_FIELDS))
    (score,) = struct.unpack("<f", fields.get("score", bytes(4)))
    return Piece(
        fields["text"].decode(), score, PieceType(fields.get("kind", PieceType.NORMAL))
    )


def _parse_fields(
    message: bytes, field_names: dict[int, str]
) -> Iterator[tuple[str, int | bytes]]:
    """Yield the requested fields of a protobuf message: varints as ints, others as raw bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
            if len(value) < size:
                raise ValueError("the message is cut off")
        if field_number in field_names:
            yield field_names[field_number], value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
