"""Token ids of many texts at once, through the tokenizers library."""

from __future__ import annotations

import os
from functools import cache

import numpy as np

from tabscore.llm.text import Texts, find_words, hash_spans

#: A worker forgets its known words beyond this number.
KNOWN_WORDS = 1_500_000
_WORDS_AT_ONCE = 2_000
_MARKS = ".,;:!?"


def default_tokenizer() -> str:
    """The tokenizer file that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@cache
def load_encoder(path: str) -> Encoder:
    """One encoder for each tokenizer file and worker process, so that known words serve later tasks."""
    return Encoder(path)


class Encoder:
    """Encodes texts as ``encode(text, add_special_tokens=False)`` does, each distinct word once.

    Natural text repeats its words, and encoding a word costs far more than finding it again.
    A tokenizer that doesn't drop white space has ids that depend on what surrounds a word; it
    gets whole texts instead.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        probe = "Two words' end,\n\t 3 more."
        self.by_word = self._ids([probe])[0] == [x for ids in self._ids(probe.split()) for x in ids]
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for word, i in vocabulary.items() if word.endswith("</w>")]] = True
        self._forget()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        # hashes of known words in order, and each one's place in the arrays below: a dict would take ten times as much
        self.known, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.stored: list[tuple[int, ...]] = []
        self.lengths = np.zeros(1 << 16, np.int64)
        self.begins = np.zeros(1 << 16, np.int64)
        self.pool = np.zeros(1 << 18, np.uint32)
        self.used = 0

    def _encode_words(self, words: list[str], parts: int) -> tuple[np.ndarray, np.ndarray]:
        """All words' ids end to end, and how many each word has.

        Words that each hold ``parts`` parts with an end mark are cheaper to encode as one text.
        """
        if parts:
            ids = np.array(self._ids([" ".join(words)])[0], np.uint32)
            cuts = np.flatnonzero(self.ends[ids]) + 1
            if len(cuts) == parts * len(words):  # else a letter fell apart in lower case
                return ids, np.diff(cuts[parts - 1::parts], prepend=0)
        each = self._ids(words)
        return np.array([x for ids in each for x in ids], np.uint32), np.fromiter(map(len, each), np.int64, len(each))

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        kinds: tuple[list, list, list] = ([], [], [])
        for pair in zip(hashes, words, strict=True):
            word = pair[1]
            kinds[1 if word.isalpha() else 2 if word[-1] in _MARKS and word[:-1].isalpha() else 0].append(pair)
        for parts, pairs in enumerate(kinds):
            for first in range(0, len(pairs), _WORDS_AT_ONCE):
                some, batch = zip(*pairs[first:first + _WORDS_AT_ONCE], strict=True)
                self._store(some, *self._encode_words(list(batch), parts))
        added = np.array([h for some in self.stored for h in some], np.uint64)
        order = np.argsort(added)
        at = np.searchsorted(self.known, added[order])
        self.places = np.insert(self.places, at, len(self.known) + order)
        self.known = np.insert(self.known, at, added[order])
        self.stored = []

    def _store(self, hashes: tuple[int, ...], ids: np.ndarray, lengths: np.ndarray) -> None:
        n, end = len(self.known) + sum(map(len, self.stored)), self.used + len(ids)
        while n + len(hashes) > len(self.lengths):
            self.lengths, self.begins = (np.concatenate([x, np.zeros_like(x)]) for x in (self.lengths, self.begins))
        while end > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.lengths[n:n + len(hashes)] = lengths
        self.begins[n:n + len(hashes)] = self.used + np.cumsum(lengths) - lengths
        self.pool[self.used:end] = ids
        self.used = end
        self.stored.append(hashes)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and one offset more than texts."""
        if not self.by_word:
            raw = texts.data.tobytes()
            ids = self._ids([raw[a:b].decode() for a, b in zip(texts.offsets[:-1], texts.offsets[1:], strict=True)])
            offsets = np.cumsum([0, *map(len, ids)])
            return np.fromiter((x for one in ids for x in one), np.uint32, int(offsets[-1])), offsets
        words = find_words(texts)
        distinct, example, which = np.unique(hash_spans(texts.data, words.starts, words.ends), return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > KNOWN_WORDS:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        new = np.flatnonzero(np.append(self.known, distinct[-1:] + np.uint64(1))[at] != distinct)
        if len(new):
            raw, example = texts.data.tobytes(), example[new]
            self._learn(distinct[new].tolist(), [raw[a:b].decode() for a, b in zip(words.starts[example].tolist(), words.ends[example].tolist(), strict=True)])
            at = np.searchsorted(self.known, distinct)
        slots = self.places[at][which]
        lengths = self.lengths[slots]
        ends = np.cumsum(lengths)
        ids = self.pool[np.repeat(self.begins[slots] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.concatenate([[0], ends])[words.per_text]
