"""Token ids of whole texts, exactly as the tokenizer gives them, at a high rate.

Neither tokenizer joins characters across the start of white space that follows
a word.  A text can thus be cut there, and each distinct word needs encoding
only once in a worker process; the ids of repeated words come from a dictionary.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

# Before white space that follows a word.
CUT = re.compile(r"(?<=\S)(?=[ \n])")
# Up to here, letters are single characters in normal form C and keep it in lower case.
LAST_LATIN = "ɏ"
# After letters, these start a part of their own in every vocabulary; ' and _ may not.
SYMBOLS = "!\"#$%&()*+,-./:;<=>?@[\\]^`{|}~"


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


class TextEncoder(dict):
    """Encodes texts with one tokenizer file; as a dict, it maps words to their ids.

    ``keeps_space``: the vocabulary has tokens with white space in them (byte-level
    BPE); otherwise white space only separates words and letters are lower-cased.
    Ids are little-endian unsigned 32-bit integers.  Strings that look like
    special tokens are ordinary text.  ``words`` bounds the dictionary.
    """

    def __init__(self, path: str, keeps_space: bool, words: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.keeps_space = keeps_space
        self.words = words
        self.letters = byte_letters()
        self.new_line = self.whole("\n")

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes | None:
        if self.keeps_space and word[-1].isspace():
            return None  # the next cut would be inside white space
        lead = word[0] if self.keeps_space and word[0] in " \n" else ""
        letters = word[1:] if lead else word
        end = ""
        if letters[-1:] in SYMBOLS:
            letters, whole = letters.rstrip(SYMBOLS), letters
            end = whole[len(letters) :]
        if not self.keeps_space:
            letters = letters.lower()
        if not letters.isalpha() or not letters.isascii() and max(letters) > LAST_LATIN:
            found = self.whole(word)
        elif end:
            found = self[lead + letters] + self[end]
        elif lead == "\n":
            found = self.new_line + self[letters]
        elif lead + letters != word:
            found = self[letters]
        else:
            if not letters.isascii():
                letters = letters.encode().decode("latin-1").translate(self.letters)
            found = array("I", [t.id for t in self.model.tokenize(self.letters[32] + letters if lead else letters)]).tobytes()
        if len(self) < self.words:
            self[word] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """The ids of the whole text; null and empty texts have none."""
        if not text:
            return b""
        if not self.keeps_space:
            return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
        if "\0" not in text:
            words = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
            try:
                return b"".join(map(self.__getitem__, words))
            except TypeError:  # runs of white space
                pass
        return b"".join(self.whole(x) if x[-1].isspace() else self[x] for x in CUT.split(text))


@lru_cache(maxsize=1)
def text_encoder(path: str, keeps_space: bool) -> TextEncoder:
    """This process's encoder: a worker's later tasks know the words of its earlier ones."""
    return TextEncoder(path, keeps_space)
