r"""Vectorized pre-tokenizer that splits text into pieces for byte-level BPE without running a regex.

The pieces are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
Each code point is assigned a character class that encodes the lookahead the pattern needs, and each class maps to a
transition function of a small DFA. Function composition is associative, so the state at every position of every
text can be computed with a parallel prefix scan over whole arrays (Hillis and Steele, 1986).
"""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearsay.llm.arrays import to_binary_array, flatten_strings

# Code points with the Unicode White_Space property.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
_WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Suffixes that form a contraction when they follow an apostrophe.
_CONTRACTION_SUFFIXES = ["s", "t", "re", "ve", "m", "ll", "d"]

# The first four classes double as the DFA states for a run of that class. The rest are whitespace followed by
# non-whitespace (a space, or any other kind), and an apostrophe followed by a contraction suffix (one or two letters).
_CLASSES = (
    LETTER,
    NUMBER,
    OTHER,
    WHITE,
    LAST_SPACE,
    LAST_WHITE,
    SHORT_QUOTE,
    LONG_QUOTE,
) = range(8)
BETWEEN_PIECES, AFTER_LEADING_SPACE, ONE_LETTER_DUE, TWO_LETTERS_DUE = range(4, 8)
_STATES = range(8)


def split_pieces(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts into a flat array of pieces and per-text offsets into it. Input must be valid UTF-8."""
    data, text_offsets = flatten_strings(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    byte_offsets = np.flatnonzero((data & 0xC0) != 0x80)
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[np.searchsorted(byte_offsets, text_offsets)] = True
    starts = byte_offsets[
        _automaton().piece_starts(
            _classify_code_points(code_points, is_boundary), is_boundary[:-1]
        )
    ]
    return to_binary_array(data, np.append(starts, len(data))), np.searchsorted(
        starts, text_offsets
    )


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state for a code point of the given class, and whether that code point starts a piece."""
    if char_class == LETTER and state in (ONE_LETTER_DUE, TWO_LETTERS_DUE):
        return ONE_LETTER_DUE if state == TWO_LETTERS_DUE else BETWEEN_PIECES, False
    if char_class in (SHORT_QUOTE, LONG_QUOTE):
        if state in (OTHER, AFTER_LEADING_SPACE):
            return OTHER, False
        return ONE_LETTER_DUE if char_class == SHORT_QUOTE else TWO_LETTERS_DUE, True
    if char_class in (LAST_SPACE, LAST_WHITE):
        return AFTER_LEADING_SPACE if char_class == LAST_SPACE else BETWEEN_PIECES, True
    return char_class, state not in (char_class, AFTER_LEADING_SPACE)


class _Automaton:
    """DFA that assigns an id to every reachable transition function and precomputes their composition table.

    Constant functions come first, so the id of a constant function equals its target state.
    """

    def __init__(self):
        class_functions = [
            tuple(_transition(state, char_class)[0] for state in _STATES)
            for char_class in _CLASSES
        ]
        functions = list(
            dict.fromkeys(
                [(state,) * len(_STATES) for state in _STATES] + class_functions
            )
        )
        for first in functions:
            functions += {
                self._then(first, second) for second in class_functions
            } - set(functions)
        self._of_class = np.array(
            [functions.index(function) for function in class_functions], np.uint8
        )
        self._composed = np.zeros((256, 256), np.uint8)
        for function_id, first in enumerate(functions):
            self._composed[function_id, : len(functions)] = [
                functions.index(self._then(first, f)) for f in functions
            ]
        self._starts_piece = np.array(
            [
                [_transition(state, char_class)[1] for char_class in _CLASSES]
                for state in _STATES
            ]
        )

    def piece_starts(
        self, classes: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask of the code points that start a piece."""
        prefix_ids = np.roll(self._of_class.take(classes), 1)
        prefix_ids[is_text_start] = BETWEEN_PIECES
        stride = 1
        while prefix_ids.max(initial=0) >= len(_STATES):
            pairs = prefix_ids[:-stride].astype(np.uint16) << 8 | prefix_ids[stride:]
            prefix_ids[stride:] = self._composed.take(pairs)
            stride *= 2
        return self._starts_piece.take(prefix_ids * len(_CLASSES) + classes)

    @staticmethod
    def _then(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
        return tuple(second[state] for state in first)


_automaton = cache(_Automaton)


def _classify_code_points(
    code_points: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return the character class of each code point. Lookahead stops at the text boundaries in ``is_boundary``."""
    classes = _build_class_table().take(code_points)
    is_whitespace = classes == WHITE
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    )
    classes[last_whitespace] = np.where(
        code_points[last_whitespace] == ord(" "), LAST_SPACE, LAST_WHITE
    )
    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in _CONTRACTION_SUFFIXES:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        classes[matches] = SHORT_QUOTE if len(suffix) == 1 else LONG_QUOTE
    return classes


@cache
def _build_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class (without lookahead) using Arrow's Unicode tables."""
    all_chars_utf8 = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
        .encode()
    )
    data = np.frombuffer(all_chars_utf8, np.uint8)
    characters = to_binary_array(
        data, np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    ).cast(pa.string())
    classes = np.full(len(characters), OTHER, np.uint8)
    classes[np.asarray(pc.utf8_is_alpha(characters))] = LETTER
    classes[np.asarray(pc.utf8_is_numeric(characters))] = NUMBER
    classes[_WHITE_SPACE] = WHITE
    return classes
