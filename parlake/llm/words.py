"""Texts as arrays of word numbers, made without handling each word in Python."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# No UTF-8 text holds these bytes. They count as words of their own, and mark where a part of a text or a text ends.
END, TEXT_END = b"\xff", b"\xfe"


def numbered_words(text: bytes) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of a text, split at spaces and tabs, and the text as their numbers.

    ``END`` is number 0, and the numbers begin with one of it.
    """
    letters = np.frombuffer(END + text, np.uint8)
    end, word = letters >= TEXT_END[0], (letters != 32) & (letters != 9)
    starts = word.copy()
    starts[1:] &= ~word[:-1] | end[:-1] | end[1:]
    offsets = np.append(np.flatnonzero(starts[word]), np.count_nonzero(word)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(letters[word])]).dictionary_encode()
    return words.dictionary, words.indices.to_numpy().astype(np.int64)
