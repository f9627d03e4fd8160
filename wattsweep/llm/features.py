"""Statistics of a document's whole text as a fixed row of numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from wattsweep.llm import texts as tx

NAMES = ("log_bytes", "log_words", "mean_word_bytes", "spread_word_bytes", "share_upper", "share_digit",
         "share_symbol", "share_punctuation", "share_space", "share_high_bytes", "symbols_per_word",
         "share_repeated_words", "share_repeated_triples", "words_per_line", "share_words_ending_symbol",
         "share_words_without_letter", "share_upper_words", "share_one_byte_words", "share_pipe_or_bracket")

_CLASSES = np.zeros((256, 7), bool)
_CLASSES[ord("A"):ord("Z") + 1, 0] = True
_CLASSES[ord("0"):ord("9") + 1, 1] = True
_CLASSES[[ord(c) for c in "#*$%&|<>@^~=_{}[]\\/+"], 2] = True
_CLASSES[[ord(c) for c in ".,;:!?\"'()-"], 3] = True
_CLASSES[[0x20, *range(0x09, 0x0E)], 4] = True
_CLASSES[0x80:, 5] = True
_CLASSES[[ord(c) for c in "|<>{}[]"], 6] = True
_LETTER = _CLASSES[:, 0] | _CLASSES[:, 5]
_LETTER[ord("a"):ord("z") + 1] = True
_NEWLINE = np.arange(256) == 0x0A


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring bounds."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return (total[bounds[1:]] - total[bounds[:-1]]).astype(float)


def _repeats(codes: np.ndarray, doc: np.ndarray, n_docs: int) -> np.ndarray:
    """Per document, how many codes equal an earlier one of the same document."""
    order = np.lexsort((codes, doc))
    again = (codes[order][1:] == codes[order][:-1]) & (doc[order][1:] == doc[order][:-1])
    return np.bincount(doc[order][1:][again], minlength=n_docs).astype(float)


def statistics(column: pa.Array) -> np.ndarray:
    """One row of ``NAMES`` per text.  Null and empty texts give zeros."""
    data, offsets = tx.text_buffer(column)
    starts, ends, first = tx.word_bounds(data, offsets)
    codes = tx.word_codes(data, starts, ends)
    n_bytes, n_words = np.diff(offsets).astype(float), np.diff(first).astype(float)
    bytes_, words = np.maximum(n_bytes, 1), np.maximum(n_words, 1)
    doc = np.repeat(np.arange(len(n_words)), np.diff(first))
    lengths = (ends - starts).astype(float)
    mean = _sums(ends - starts, first) / words
    spread = np.sqrt(np.bincount(doc, (lengths - mean[doc]) ** 2, len(n_words)) / words)
    upper, digit, symbol, mark, space, high, pipe = (_sums(_CLASSES[data, k], offsets) for k in range(7))
    letters = np.concatenate([[0], np.cumsum(_LETTER[data], dtype=np.int64)])
    uppers = np.concatenate([[0], np.cumsum(_CLASSES[data, 0], dtype=np.int64)])
    word_letters, word_uppers = letters[ends] - letters[starts], uppers[ends] - uppers[starts]
    inner = np.flatnonzero(doc[2:] == doc[:-2]) if len(doc) > 2 else np.empty(0, np.int64)
    triples = tx.Rolling(codes)(inner, inner + 3)
    return np.column_stack([
        np.log1p(n_bytes), np.log1p(n_words), mean, spread, upper / bytes_, digit / bytes_,
        symbol / bytes_, mark / bytes_, space / bytes_, high / bytes_, symbol / words,
        _repeats(codes, doc, len(n_words)) / words,
        _repeats(triples, doc[inner], len(n_words)) / words,
        n_words / (1 + _sums(_NEWLINE[data], offsets)),
        _sums(_CLASSES[data[ends - 1], 2], first) / words, _sums(word_letters == 0, first) / words,
        _sums((word_uppers > 1) & (2 * word_uppers > word_letters), first) / words,
        _sums(lengths == 1, first) / words, pipe / bytes_])
