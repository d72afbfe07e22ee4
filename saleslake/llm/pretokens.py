"""Splitting UTF-8 text into the pre-tokens of byte-level BPE, all characters at the same time.

The pre-tokens are those of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?letters+| ?numbers+| ?others+|\\s+(?!\\S)|\\s+

so one begins where the kind of character changes. A space belongs to what follows it, and of
longer white space only the last character is split off.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from functools import lru_cache

import numpy as np

from .textcells import WHITE_SPACE

OTHER, BLANK, LETTER, NUMBER = range(4)


@lru_cache(maxsize=1)
def char_kinds() -> np.ndarray:
    """The kind of every Unicode character."""
    kinds = np.array([{"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(code))[0], OTHER)
                      for code in range(sys.maxunicode + 1)], np.uint8)
    kinds[[ord(c) for c in re.findall(f"[{WHITE_SPACE}]", "".join(map(chr, range(0x3001))))]] = BLANK
    return kinds


def _kinds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The kind of the character that each byte belongs to, and first and last byte of all
    white space that takes several bytes."""
    kind = char_kinds()[:256][data]
    first = np.flatnonzero(data >= 0xC0)
    lead = data[first].astype(np.int64)
    size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    code = lead & (0x7F >> size)
    for k in range(1, 4):
        longer = size > k
        code[longer] = code[longer] << 6 | data[first[longer] + k] & 0x3F
    wide = char_kinds()[code]
    for k in range(4):
        longer = size > k
        kind[first[longer] + k] = wide[longer]
    blank = wide == BLANK
    return kind, first[blank], (first + size - 1)[blank]


def pretoken_starts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where the pre-tokens begin in the bytes of consecutive texts that end at `ends`."""
    if not len(data):
        return np.empty(0, np.int64)
    kind, first, last = _kinds(data)
    heads = np.r_[0, ends[ends < len(data)]]
    change = np.r_[False, kind[1:] != kind[:-1]]
    change[heads] = False
    begins = change.copy()
    begins[1:] &= data[:-1] != ord(" ")
    begins[:-1] |= change[1:] & (kind[:-1] == BLANK)
    split = begins[last]
    begins[last] = False
    begins[first] |= split
    begins[heads] = True

    mark = np.flatnonzero(begins & (data == ord("'")))
    room = ends[np.searchsorted(ends, mark, "right")] - mark
    one, two = (data.take(mark + k, mode="clip").astype(np.int64) for k in (1, 2))
    short = (room > 1) & np.isin(one, list(b"stmd"))
    long = (room > 2) & np.isin(one * 256 + two, [int.from_bytes(x) for x in (b"re", b"ve", b"ll")])
    begins[mark[short | long] + 1] = False
    after = np.r_[mark[short] + 2, mark[long] + 3]
    begins[after[after < len(data)]] = True
    return np.flatnonzero(begins)
