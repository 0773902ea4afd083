"""Texts as sequences of numbered segments, so that each distinct segment is tokenized once.

A segment is a run of characters up to the next space that precedes another character; that
space begins the next segment. Byte-pair vocabularies never join characters across such a
space, so the tokens of a text are those of its segments in order.
"""

from __future__ import annotations

import re

# Distinct segments held at once (about 150 MB); when more have come, the store starts anew.
MOST_SEGMENTS = 500_000

RUN_OF_SPACE = re.compile(r" (?:\s|\Z)")
BEFORE_WORD = re.compile(r"(?= \S)")


class Segments:
    """Numbers the segments of text batches and keeps what ``encode`` gives for each.

    ``encode`` takes a list of new segments and returns one value for each.
    """

    def __init__(self, encode, most: int = MOST_SEGMENTS):
        self.encode, self.most = encode, most
        self.numbers: dict[str, int] = {}
        self.values: list = []

    def add(self, texts: list[str]) -> list[list[int]]:
        """The segment numbers of each text, valid until the next call."""
        if len(self.numbers) > self.most:
            self.numbers, self.values = {}, []
        numbers, out, new = self.numbers, [], []
        for text in texts:
            parts = segments(text)
            codes = list(map(numbers.get, parts))
            if None in codes:
                for i, code in enumerate(codes):
                    if code is None:
                        codes[i] = numbers.setdefault(parts[i], len(numbers))
                        if codes[i] == len(self.values) + len(new):
                            new.append(parts[i])
            out.append(codes)
        if new:
            self.values.extend(self.encode(new))
        return out


def segments(text: str) -> list[str]:
    """The segments of a text; joined, they give the text again."""
    if RUN_OF_SPACE.search(text):
        return [part for part in BEFORE_WORD.split(text) if part]
    first, *rest = text.split(" ")
    parts = [" " + part for part in rest]
    return [first, *parts] if first else parts
