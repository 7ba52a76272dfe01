"""Cutting texts where a tokenizer is certain to end a token.

The parts between such cuts can be encoded one by one, and so only once for
each distinct part. Byte-level BPE tokenizers first split texts into
pre-tokens: runs of letters, of digits or of other signs, each with the blank
before it, and white space. Between ASCII characters the ends of pre-tokens
follow from the two neighbours alone. Around other characters a cut is made
only before white space, so a part may hold several pre-tokens.
"""

from __future__ import annotations

import numpy as np

from tidemark.llm.arrays import BYTE_VALUES, SPACE, Texts, range_hashes

BLANK = 32
#: Kinds of ASCII characters: 1 letter, 2 digit, 3 other sign, 0 white space or control character.
KIND = np.zeros(256, dtype=np.uint8)
KIND[33:127] = [1 if chr(i).isalpha() else 2 if chr(i).isdigit() else 3 for i in range(33, 127)]
#: White-space characters beyond ASCII, among them one that older Unicode versions counted.
WIDE_SPACES = [0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
               0x3000]
WIDE_CODES = np.array([int.from_bytes(chr(i).encode(), "big") for i in WIDE_SPACES])


def _pair_cuts() -> np.ndarray:
    """Whether a pre-token ends between two ASCII characters, at 256 * first + second."""
    first, second = KIND[:, None], KIND[None, :]
    cuts = (first > 0) & (second > 0) & (first != second)
    cuts[ord("'")] = False  # 's, 't and the like stay whole
    cuts |= (first > 0) & SPACE[None, :]
    cuts |= (SPACE & (np.arange(256) != BLANK))[:, None] & (second > 0)
    return cuts.ravel()


PAIR_CUTS = _pair_cuts()


def after_wide_sign(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether a character beyond ASCII that is no white space ends before each place."""
    wide = np.flatnonzero(data[at - 1] >= 128)
    last = at[wide].astype(np.int64)
    code = data[last - 1] | data[last - 2].astype(np.int64) << 8
    three = np.where(last >= 3, code | data[last - 3].astype(np.int64) << 16, code)
    found = np.zeros(len(at), dtype=bool)
    found[wide] = ~(np.isin(code, WIDE_CODES) | np.isin(three, WIDE_CODES))
    return found


def word_starts(texts: Texts) -> np.ndarray:
    """Where texts start, and every blank that follows something other than white space."""
    data = texts.data
    at = np.flatnonzero(data[1:] == BLANK) + 1
    at = at[(KIND[data[at - 1]] > 0) | after_wide_sign(data, at)]
    return with_text_starts(texts, at)


def pretoken_starts(texts: Texts, whole: list[bytes] = ()) -> np.ndarray:
    """Where texts start, and every certain end of a pre-token; ``whole`` strings are parts."""
    data = texts.data
    cuts = np.zeros(len(data), dtype=bool)
    cuts[1:] = PAIR_CUTS[data[:-1].astype(np.uint16) << 8 | data[1:]]
    white = np.flatnonzero(SPACE[data[1:]] & (data[:-1] >= 128)) + 1
    cuts[white] = after_wide_sign(data, white)
    # Of a run of white space, the last character stands apart from the others.
    run = np.flatnonzero(SPACE[data[:-2]] & SPACE[data[1:-1]] & (KIND[data[2:]] > 0)) + 1
    cuts[np.setdiff1d(run, texts.bounds - 1)] = True
    joined = data.tobytes() if whole else b""
    for special in whole:
        at = joined.find(special)
        while at >= 0:
            end = at + len(special)
            if np.searchsorted(texts.bounds, at, "right") < np.searchsorted(texts.bounds, end):
                end = at + 1  # reaches over the end of a text
            else:
                cuts[at + 1:end] = False
                if at > 1 and SPACE[data[at - 2:at]].all():
                    cuts[at - 1] = False  # the run ends here, as at the end of a text
                cuts[[at, *([end] if end < len(data) else [])]] = True
            at = joined.find(special, end)
    return with_text_starts(texts, np.flatnonzero(cuts))


def with_text_starts(texts: Texts, at: np.ndarray) -> np.ndarray:
    return np.union1d(at, texts.bounds[:-1][np.diff(texts.bounds) > 0])


class Parts:
    """The parts of a block of texts between cuts, with hashes to tell them apart."""

    def __init__(self, texts: Texts, start: np.ndarray):
        self.data = texts.data.tobytes()
        self.start, self.end = start, np.append(start[1:], len(texts.data))
        self.first = np.searchsorted(start, texts.bounds)
        self.hashes = range_hashes(BYTE_VALUES[texts.data], self.start, self.end)

    def __getitem__(self, part: int) -> bytes:
        return self.data[self.start[part]:self.end[part]]
