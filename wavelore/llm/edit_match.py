"""Approximate occurrences of known passages in texts.

A passage with at most ``k`` edits still holds one of its ``k + 1`` pieces
unchanged.  One automaton finds all pieces of all passages in a text, and
Myers' bit-parallel edit distance checks the text around each hit.
"""

from __future__ import annotations

from functools import cached_property

import ahocorasick


def fold(text: str | None) -> str:
    """Lower-case text with single blanks between words."""
    return " ".join((text or "").lower().split())


def best_end(pattern: str, text: str) -> tuple[int, int]:
    """Least edit distance between ``pattern`` and any part of ``text``, and where the first such part ends.

    Each bit of an integer holds one row's step in the distance matrix, so one
    character of the text takes a few operations on whole columns.
    """
    size = len(pattern)
    places: dict[str, int] = {}
    for i, char in enumerate(pattern):
        places[char] = places.get(char, 0) | 1 << i
    every, last = (1 << size) - 1, 1 << size - 1
    up, down, distance = every, 0, size
    best, end = size, 0
    for i, char in enumerate(text):
        equal = places.get(char, 0)
        diagonal = ((equal & up) + up ^ up) | equal | down
        right, left = down | ~(diagonal | up) & every, up & diagonal
        if right & last:
            distance += 1
        elif left & last:
            distance -= 1
            if distance < best:
                best, end = distance, i + 1
        right, left = right << 1, left << 1
        up, down = (left | ~(diagonal | right)) & every, right & diagonal & every
    return best, end


def within_word(text: str, place: int) -> bool:
    """Whether a cut at ``place`` would part a word of the text."""
    return 0 < place < len(text) and text[place - 1].isalnum() and text[place].isalnum()


class PassageFinder:
    """Finds every passage within its budget of edits.

    ``passages`` maps an id to a folded text; one edit is allowed for each
    ``chars_per_edit`` characters.  Passages too short for an edit must stand
    as whole words.
    """

    def __init__(self, passages: dict[int, str], chars_per_edit: int):
        self.passages, self.chars_per_edit = passages, chars_per_edit

    def __reduce__(self):
        return PassageFinder, (self.passages, self.chars_per_edit)

    @cached_property
    def pieces(self) -> ahocorasick.Automaton:
        """Each piece with the passages that hold it and its place in them."""
        owners: dict[str, list[tuple[int, int]]] = {}
        for key, text in self.passages.items():
            count = len(text) // self.chars_per_edit + 1
            cuts = [k * len(text) // count for k in range(count + 1)]
            for a, b in zip(cuts, cuts[1:]):
                owners.setdefault(text[a:b], []).append((key, a))
        automaton = ahocorasick.Automaton()
        for piece, places in owners.items():
            automaton.add_word(piece, (len(piece), places))
        automaton.make_automaton()
        return automaton

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """``(id, start, end, edits)`` of the passages in a folded text; of overlapping finds of one passage the first."""
        found, tried = [], {}
        for last, (size, places) in self.pieces.iter(text):
            for key, offset in places:
                passage = self.passages[key]
                budget = len(passage) // self.chars_per_edit
                start = last + 1 - size - offset
                done = tried.get(key)
                if done is not None and start <= done:
                    continue
                if not budget and (within_word(text, start) or within_word(text, last + 1)):
                    continue
                if text.startswith(passage, max(start, 0)) and start >= 0:
                    found.append((key, start, start + len(passage), 0))
                    tried[key] = start + len(passage) - 1
                    continue
                low = max(0, start - budget)
                edits, end = best_end(passage, text[low : start + len(passage) + budget])
                if edits <= budget:
                    back, length = best_end(passage[::-1], text[low : low + end][::-1])
                    found.append((key, low + end - length, low + end, edits))
                    tried[key] = low + end - 1
        return found
