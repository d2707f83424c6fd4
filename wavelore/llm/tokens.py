"""Token ids of texts by a given tokenizer file."""

from __future__ import annotations

import unicodedata
from array import array

import numpy as np
from tokenizers import Tokenizer

#: Words whose ids are remembered, at most, and the longest such word in bytes.
MAX_WORDS = 800_000
MAX_WORD_BYTES = 64

MARKS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class Letters(dict):
    """For ``str.translate``: each letter in the form in which a tokenizer hands it to its vocabulary."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        char = chr(code)
        if self.tokenizer.normalizer is not None:
            char = self.tokenizer.normalizer.normalize_str(char)
        self[code] = "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(char))
        return self[code]


class WordEncoder(dict):
    """Ids of texts, encoded word by word with a memory for recent words.

    This needs a tokenizer that drops white space and parts letters from the
    punctuation marks after them; the ids then equal those of the whole text.
    ``definition`` is the content of the tokenizer's JSON file.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.definition, self.older, self.tokenizer = definition, {}, None

    def __reduce__(self):
        return WordEncoder, (self.definition,)

    def __missing__(self, word: bytes) -> bytes:
        packed = self.older.get(word) or self.parts(word)
        if len(word) <= MAX_WORD_BYTES:
            if len(self) >= MAX_WORDS // 2:
                self.older = dict(self)
                self.clear()
            self[word] = packed
        return packed

    def parts(self, word: bytes) -> bytes:
        """Ids of a new word.

        Marks after a last letter or digit are looked up on their own.  A word
        of letters alone is one unit for the vocabulary and goes there directly.
        """
        if self.tokenizer is None:
            self.tokenizer = Tokenizer.from_str(self.definition)
            self.letters = Letters(self.tokenizer)
        stem = word.rstrip(MARKS)
        if stem != word and stem[-1:].isalnum() and b"<|" not in word:
            return self[stem] + self[word[len(stem) :]]
        text = word.decode("utf-8")
        lowered = text.lower()
        # A letter can lower to a letter and a mark, which the vocabulary gets apart.
        if text.isalpha() and (text.isascii() or lowered.isalpha() and unicodedata.is_normalized("NFC", lowered)):
            ids = [token.id for token in self.tokenizer.model.tokenize(text.translate(self.letters))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def encode(self, text: str | None, end: int) -> np.ndarray:
        """The text's ids and then ``end``; a NULL text counts as empty."""
        words = (text or "").encode("utf-8", "replace").split()
        return np.frombuffer(b"".join([*map(self.__getitem__, words), end.to_bytes(4, "little")]), dtype="<u4")
