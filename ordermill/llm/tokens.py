"""Token ids of texts, from a tokenizer that drops white space."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from tokenizers import Tokenizer


#: New words that the tokenizer gets at once: a call costs as much as several words, and long texts cost more for each word.
TOGETHER = 50


class WordTokens(dict):
    """Little-endian 32-bit ids of words, remembered for about the first ``limit`` words.

    When a tokenizer splits at white space and drops it, a text's ids are
    those of its words one after another, and most words have been seen before.
    """

    def __init__(self, tokenizer: Tokenizer, limit: int = 300_000):
        super().__init__()
        self.tokenizer, self.limit = tokenizer, limit

    def _encoded(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each word with its ids, which are told apart by where their tokens begin."""
        for i in range(0, len(words), TOGETHER):
            some = words[i: i + TOGETHER]
            texts = [word.decode("utf-8", "replace") for word in some]
            found = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
            begins = np.fromiter((begin for begin, _ in found.offsets), np.int64, len(found))
            ends = (4 * np.searchsorted(begins, np.cumsum([len(text) + 1 for text in texts]))).tolist()
            ids = np.array(found.ids, "<u4").tobytes()
            yield from zip(some, (ids[b:e] for b, e in zip([0, *ends], ends)))

    def of(self, text: str | None) -> bytes:
        words = (text or "").encode("utf-8", "replace").split()
        found = list(map(self.get, words))
        if None in found:
            new = dict(self._encoded(list({word for word, ids in zip(words, found) if ids is None})))
            if len(self) < self.limit:
                self.update(new)
            found = [new[word] if ids is None else ids for word, ids in zip(words, found)]
        return b"".join(found)
