"""Byte-level byte-pair merging by a vocabulary file, for use inside tasks.

A text is first split into words; merges never cross them.  A word's symbols form a linked
list, and a heap holds every adjacent pair that has a rank, lowest rank and leftmost first.
"""

from __future__ import annotations

import heapq
import json
import os
import re

from tokenizers import Tokenizer

#: White space, letters and numbers below U+0250.  There the library's Unicode classes are
#: these few ranges, and a text is its own composed form.
_SPACE, _LETTER, _NUMBER = r"\t-\r \x85\xa0", "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾"
_BEYOND = re.compile("[^\0-ɏ]")


def read_vocabulary(file_name: str, folder: str | None = None) -> str:
    """The content of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), encoding="utf-8") as f:
        return f.read()


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Merges:
    """A vocabulary's merges, its word splitting and its special tokens."""

    def __init__(self, vocabulary: str) -> None:
        data = json.loads(vocabulary)
        model, symbols = data["model"], _byte_symbols()
        ids, end = model["vocab"], model["end_of_word_suffix"] or ""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        #: (left id, right id) -> (rank, merged id)
        self.pairs = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.inner = [ids[s] for s in symbols]
        self.final = [ids[s + end] for s in symbols]
        self.specials = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.special = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")")
        of = {s: b for b, s in enumerate(symbols)}
        #: The bytes that each id stands for.
        self.bytes = {i: bytes(of[c] for c in t.removesuffix(end)) for t, i in ids.items() if t not in self.specials}
        self.bytes |= {i: t.encode() for t, i in self.specials.items()}
        self._library = Tokenizer.from_str(vocabulary)
        self._lowers = self._library.normalizer is not None
        if self._lowers:
            words = f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTER}]+|[{_NUMBER}]|[^{_SPACE}{_LETTER}{_NUMBER}]+"
        else:
            words = (
                f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^{_SPACE}{_LETTER}{_NUMBER}]+"
                f"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
            )
        self._words = re.compile(words)

    def words(self, text: str) -> list[str]:
        """The stretches of a text without special tokens that merges stay within."""
        if not _BEYOND.search(text):
            return self._words.findall(text.lower() if self._lowers else text)
        if self._lowers:
            text = self._library.normalizer.normalize_str(text)
        return [text[a:b] for _, (a, b) in self._library.pre_tokenizer.pre_tokenize_str(text)]

    def merge(self, word: str) -> tuple[list[int], int]:
        """The symbols left in place after all merges (merged ones are -1), and the number of merges."""
        data, pairs = word.encode("utf-8"), self.pairs
        symbols = [self.inner[b] for b in data]
        symbols[-1] = self.final[data[-1]]
        size = len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(*pairs[p], i, p) for i, p in enumerate(zip(symbols, symbols[1:])) if p in pairs]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, merged, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= size or (symbols[i], symbols[j]) != pair:
                continue  # one of the two has merged since
            symbols[i], symbols[j] = merged, -1
            merges += 1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (p := (merged, symbols[k])) in pairs:
                    heapq.heappush(heap, (*pairs[p], i, p))
            if (h := before[i]) >= 0 and (p := (symbols[h], merged)) in pairs:
                heapq.heappush(heap, (*pairs[p], h, p))
        return symbols, merges


class WordMemo(dict):
    """What ``make`` gives for each word that comes again; forgets everything when it holds too many words."""

    def __init__(self, make, limit: int = 1_000_000) -> None:
        super().__init__()
        self._make, self._limit = make, limit
        #: Whether a word with this end of its hash has come before; many words never come again.
        self._met = bytearray(1 << 21)

    def __missing__(self, word: str):
        if len(self) >= self._limit:
            self.clear()
        found, place = self._make(word), hash(word) % len(self._met)
        if self._met[place] and len(word) <= 64:
            self[word] = found
        self._met[place] = 1
        return found
