"""Character normalization for the string kernels."""

import sys
import unicodedata
from functools import cache

import numpy as np


@cache
def letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters and combining marks to lowercase and all others to 0."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for code_point in range(len(table)):
        if unicodedata.category(chr(code_point))[0] in "LM":
            table[code_point] = ord(chr(code_point).lower()[0])
    return np.append(np.trim_zeros(table, "b"), np.uint32(0))


def map_to_letters(code_points: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Normalize code points using the lookup table from ``letter_table``."""
    return table.take(code_points, mode="clip")
