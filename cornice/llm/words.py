"""Words of a text as byte ranges, for hashing them all at once."""

from __future__ import annotations

import numpy as np

PUNCTUATION = bytes(c for c in range(128) if not chr(c).isalnum())
_SPACED = bytes.maketrans(PUNCTUATION, b" " * len(PUNCTUATION))


def plain_words(text: str | None) -> bytes:
    """Lower-case words with one space between them; ASCII punctuation separates words."""
    return b" ".join((text or "").lower().encode().translate(_SPACED).split())


def word_ranges(plain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of ``plain_words`` output."""
    if not len(plain):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    gaps = np.flatnonzero(plain == 32)
    return np.r_[0, gaps + 1], np.r_[gaps, len(plain)]
