"""Word splitting shared by the corpus operators.

Splitting works on UTF-8 bytes: every byte of a character beyond ASCII is 0x80
or higher, so byte tables classify ASCII characters and leave the others whole.
"""

from __future__ import annotations

_UPPER = bytes(range(0x41, 0x5B))
_LOWER_AZ = bytes.maketrans(_UPPER, _UPPER.lower())
_KEPT = set(b"0123456789abcdefghijklmnopqrstuvwxyz") | set(range(0x80, 0x100))
_LETTERS_AND_DIGITS = bytes(b if b in _KEPT else 0x20 for b in _LOWER_AZ)
_LETTERS = bytes(0x20 if b in b"0123456789" else b for b in _LETTERS_AND_DIGITS)


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and characters beyond ASCII."""
    return text.translate(_LETTERS_AND_DIGITS).split()


def spaced_words(text: bytes, lower: bool = False) -> list[bytes]:
    """Runs of characters other than ASCII white space, with A-Z lower-cased if asked."""
    return (text.translate(_LOWER_AZ) if lower else text).split()


def letter_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and characters beyond ASCII, with A-Z lower-cased."""
    return text.translate(_LETTERS).split()
