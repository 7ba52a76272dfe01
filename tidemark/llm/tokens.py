"""Token ids of texts, with every distinct word encoded once."""

from __future__ import annotations

import os
from functools import lru_cache
from string import punctuation

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Below this character every letter is one composed character with a one-to-one lower case.
LATIN_END = "ɐ"


class WordTokenizer(dict):
    """Encodes texts by a byte-level BPE tokenizer that lower-cases and splits words off.

    It must split at blanks and line breaks and between letters and
    punctuation, and treat every such part on its own. The ids of a text are
    then the ids of its words, one after the other. This dictionary holds the
    ids of up to ``memory`` words, so the cost follows the number of new
    ones. Words of Latin letters go to the BPE model directly; all others
    take the tokenizer's full path.
    """

    def __init__(self, definition: str, memory: int = 400_000):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.split = self.tokenizer.model.tokenize
        self.bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.memory = memory
        self.number = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.letters: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of every text as little-endian unsigned 32-bit numbers; null texts have none."""
        out = []
        for text in texts:
            out.append(b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" "))))
            if len(self) > self.memory:
                self.clear()
            if len(self.letters) > self.memory:
                self.letters.clear()
        return out

    def __missing__(self, word: str) -> bytes:
        body = word.rstrip(punctuation)
        lower = body.lower()
        ids = self.letters.get(lower)
        if ids is None and lower.isalpha() and max(lower) < LATIN_END:
            shown = lower if lower.isascii() else self.bytes(lower)[0][0]
            number = self.number
            ids = self.letters[lower] = b"".join([number[part.id] for part in self.split(shown)])
        if ids is None:
            found = self.tokenizer.encode(word, add_special_tokens=False)
            ids = np.array(found.ids, "<u4").tobytes()
        elif len(word) > len(body):
            ids += self[word[len(body):]]
        self[word] = ids
        return ids


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The process's tokenizer, which keeps its words from task to task."""
    return WordTokenizer(definition)
