"""Hash the characters, words and n-grams of a batch of texts into arrays of 64-bit integers.

An *alphabet* maps a character to its normalized form, or to ``None`` if it is a word separator.
"""

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from shotlake.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    index_ranges,
    mix,
    lengths_to_offsets,
    take_values,
)

Alphabet = Callable[[str], str | None]


def letters_and_digits(character: str) -> str | None:
    """Case-fold letters, digits and combining marks, and treat all other characters as separators."""
    return (
        character.casefold()[0] if unicodedata.category(character)[0] in "LMN" else None
    )


def letters(character: str) -> str | None:
    """Lowercase letters and treat all other characters as separators."""
    return character.lower()[0] if character.isalpha() else None


def unspaced(character: str) -> str | None:
    """Treat only ASCII whitespace as a separator, and lowercase only A to Z."""
    if character in " \t\n\v\f\r":
        return None
    return character.lower() if character.isascii() else character


def hash_characters(texts: pa.Array, alphabet: Alphabet) -> Ragged:
    """Hash each character, mapping separators to 0. Append a separator to each row and treat nulls as empty."""
    strings = [
        (raw or b"").decode(errors="replace") + " "
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    is_present = np.zeros(code_points.max(initial=0) + 1, bool)
    is_present[code_points] = True
    normalized = (
        alphabet(chr(code_point)) for code_point in np.flatnonzero(is_present).tolist()
    )
    lookup = np.zeros(len(is_present), np.uint64)
    lookup[is_present] = mix(
        np.array(
            [ord(character) + 1 if character else 0 for character in normalized],
            np.uint64,
        )
    )
    return Ragged(
        lookup.take(code_points),
        lengths_to_offsets([len(string) for string in strings]),
    )


def words(texts: pa.Array, alphabet: Alphabet = letters_and_digits) -> Ragged:
    """Compute a polynomial hash of each word from its character hashes."""
    char_hashes, offsets = hash_characters(texts, alphabet)
    starts = np.flatnonzero(np.diff(char_hashes != 0, prepend=False))[::2]
    powers = np.cumprod(np.broadcast_to(GOLDEN_GAMMA, len(char_hashes)))
    sums = np.add.reduceat(np.multiply(char_hashes, powers, out=char_hashes), starts)
    # Divide by the power at each word's start to make its hash position-independent.
    inverses = powers[len(char_hashes) - 1 - starts] * np.uint64(
        pow(int(GOLDEN_GAMMA), -len(char_hashes), 1 << 64)
    )
    return Ragged(mix(sums * inverses), np.searchsorted(starts, offsets))


def ngrams(tokens: Ragged, size: int) -> Ragged:
    """Hash each window of ``size`` consecutive tokens, in text order. Shorter rows produce no n-grams."""
    return spaced_ngrams(tokens, range(size))


def spaced_ngrams(tokens: Ragged, pattern: Sequence[int]) -> Ragged:
    """Hash the tokens at the offsets in ``pattern`` (ascending from 0) for each window that fits in a row."""
    hashes = tokens.values.copy()
    for offset in pattern[1:]:
        hashes *= GOLDEN_GAMMA
        hashes[:-offset] += tokens.values[offset:]
    return take_values(
        Ragged(mix(hashes), tokens.offsets), window_starts(tokens, pattern[-1] + 1)
    )


def circular_ngrams(tokens: Ragged, size: int) -> Ragged:
    """Hash the window of ``size`` tokens starting at each token, wrapping around at the end of the row."""
    lengths = tokens.lengths()
    padded_lengths = (lengths + size - 1) * (lengths > 0)
    positions = index_ranges(np.zeros_like(padded_lengths), padded_lengths) % np.repeat(
        lengths, padded_lengths
    )
    return ngrams(
        Ragged(
            tokens.values[np.repeat(tokens.offsets[:-1], padded_lengths) + positions],
            lengths_to_offsets(padded_lengths),
        ),
        size,
    )


def window_starts(tokens: Ragged, size: int) -> np.ndarray:
    """Return the start index of each window of ``size`` tokens that does not cross a row boundary."""
    return np.flatnonzero(
        np.arange(len(tokens.values))
        <= np.repeat(tokens.offsets[1:] - size, tokens.lengths())
    )


def shingles(texts: pa.Array, size: int) -> Ragged:
    """Hash each text's word n-grams. A text under ``size`` words yields one shingle, or none if it has no words."""
    tokens = words(texts)
    ngram_hashes = ngrams(tokens, size)
    lengths = tokens.lengths()
    is_short = (lengths > 0) & (lengths < size)
    if not is_short.any():
        return ngram_hashes
    short_rows = take_values(tokens, np.flatnonzero(np.repeat(is_short, lengths)))
    row_hashes = Ragged(
        mix(short_rows.values + short_rows.positions().astype(np.uint64)),
        short_rows.offsets,
    ).sums()
    values = np.insert(
        ngram_hashes.values, ngram_hashes.offsets[:-1][is_short], row_hashes[is_short]
    )
    return Ragged(values, lengths_to_offsets(ngram_hashes.lengths() + is_short))
