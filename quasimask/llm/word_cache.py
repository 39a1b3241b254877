"""Token ids of whole texts through a cache of word-sized chunks.

A byte-pair tokenizer cuts a text into words before it merges anything, so the
ids of a text are the ids of its words in order.  Most words of a corpus
repeat, and a worker process encodes each of them once.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterator

import numpy as np
from tokenizers import Tokenizer

# Unicode White_Space, which tokenizers use; Python's \s also takes U+001C to U+001F.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"

WITH_SPACES = re.compile(
    rf" ?[{LATIN}]+(?=[{SPACE}.,;:!?|]|\Z)| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
WITHOUT_SPACES = re.compile(rf"[{LATIN}]+(?=[{SPACE}.,;:!?|]|\Z)|[^{SPACE}]+")
SAFE_CUT = re.compile(rf"(?<=[^{SPACE}]) (?=[^{SPACE}])")

CACHE_WORDS = 1_000_000
WORDS_AT_ONCE = 256


def split_long(text: str, size: int) -> Iterator[str]:
    """Cut ``text`` into parts of about ``size`` characters, each before a single space between words.

    No token of a byte-pair tokenizer reaches across such a place.  A text
    without one stays whole.
    """
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file, keeping ``value(ids)`` of every word seen.

    ``keeps_spaces`` tells whether the tokenizer turns white space into tokens
    (byte-level vocabularies) or drops it (vocabularies with word ends).
    Special strings inside a text become their own ids, as the library does by
    default.
    """

    def __init__(self, path: str, keeps_spaces: bool, value: Callable[[list[int]], object]):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = WITH_SPACES if keeps_spaces else WITHOUT_SPACES
        self.value = value
        self.cache: dict[str, object] = {}
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = {token.content: value([i]) for i, token in added.items()}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if added else None

    def chunks(self, text: str) -> list[str]:
        if "<" not in text or self.split_special is None or not self.split_special.search(text):
            return self.words.findall(text)
        out: list[str] = []
        for part in self.split_special.split(text):
            out.extend([part] if part in self.special else self.words.findall(part))
        return out

    def encode_words(self, words: list[str]) -> list[object]:
        return [self.value(e.ids) for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def values(self, texts: list[str]) -> list[list[object]]:
        """For each text the values of its words in order; unseen words are encoded in one batch."""
        split = [self.chunks(t) for t in texts]
        unseen = set().union(*split).difference(self.cache) if split else set()
        if unseen:
            if len(self.cache) + len(unseen) > CACHE_WORDS:
                self.cache = {}
                unseen = set().union(*split)
            words = [w for w in unseen if w not in self.special]
            self.cache.update(zip(words, self.encode_words(words)))
            self.cache.update(self.special)
        return [list(map(self.cache.__getitem__, chunks)) for chunks in split]


def ids_as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class IdEncoder(WordEncoder):
    """Keeps the ids of every word as bytes, and encodes new words many at a time.

    Nothing merges across a special string, so words joined by one are encoded
    as if they stood alone, and its id tells them apart.
    """

    def __init__(self, path: str, keeps_spaces: bool):
        super().__init__(path, keeps_spaces, ids_as_bytes)
        added = self.tokenizer.get_added_tokens_decoder().items()
        plain = [(token.content, i) for i, token in added if not (token.lstrip or token.rstrip or token.single_word)]
        self.between = plain[0] if plain else None

    def encode_words(self, words: list[str]) -> list[object]:
        if self.between is None:
            return super().encode_words(words)
        text, own = self.between
        found: list[object] = []
        groups = [words[start : start + WORDS_AT_ONCE] for start in range(0, len(words), WORDS_AT_ONCE)]
        for group, encoded in zip(groups, self.tokenizer.encode_batch_fast([text.join(g) for g in groups], add_special_tokens=False)):
            ids = np.array([own, *encoded.ids, own], "<u4")
            ends, data = (4 * np.flatnonzero(ids == own)).tolist(), ids.tobytes()
            whole = len(ends) == len(group) + 1
            found += [data[a + 4 : b] for a, b in zip(ends, ends[1:])] if whole else super().encode_words(group)
        return found


@functools.lru_cache(maxsize=2)
def length_encoder(path: str, keeps_spaces: bool) -> WordEncoder:
    return WordEncoder(path, keeps_spaces, len)


@functools.lru_cache(maxsize=2)
def id_encoder(path: str, keeps_spaces: bool) -> WordEncoder:
    return IdEncoder(path, keeps_spaces)


def balanced(texts: list[str], size: int) -> Iterator[list[tuple[int, str]]]:
    """Groups of (row, part of its text) that hold about ``size`` characters each."""
    group: list[tuple[int, str]] = []
    held = 0
    for row, text in enumerate(texts):
        for part in split_long(text, size):
            group.append((row, part))
            held += len(part)
            if held >= size:
                yield group
                group, held = [], 0
    if group:
        yield group
