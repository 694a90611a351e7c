"""Token ids of whole texts, quickly, for byte-level BPE tokenizers of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How the byte-level pre-tokenizer splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A split never crosses a single space between two words, but it may cross one beside other white space.
MIXED_SPACE = re.compile(r" \s|\s ")
CACHED_WORDS = 250_000
ID_BYTES = 4
# Letters up to here have one form only, whichever way a text composes its accents.
LAST_LATIN = "\u024f"
SENTENCE_MARKS = tuple(".,;:!?")


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def word_tokenizer() -> str:
    """The vocabulary with word ends in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_symbols() -> dict[str, int]:
    """The printable character that a byte-level vocabulary writes for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenEncoder(dict):
    """Token ids as packed little-endian 32-bit numbers.

    The ids of a word after a space don't depend on its neighbours, so they are kept from text to
    text, up to ``CACHED_WORDS`` words; the dictionary itself is that store.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        symbols = _byte_symbols()
        self.special = [t["content"] for t in spec["added_tokens"]]
        ranks = {bytes(symbols[c] for c in piece): i for piece, i in spec["model"]["vocab"].items()
                 if piece not in self.special}
        self.tokenizer = Tokenizer.from_file(path)
        self.merger = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = self._whole(" " + word)
        return ids

    def _whole(self, text: str) -> bytes:
        return np.array(self.merger.encode_ordinary(text), "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of one text; null and empty texts have none."""
        if not text:
            return b""
        if any(t in text for t in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if MIXED_SPACE.search(text):
            return self._whole(text)
        first, *rest = text.split(" ")
        return self._whole(first) + b"".join(map(self.__getitem__, rest))


class WordEncoder(dict):
    """Like :class:`TokenEncoder`, for lower-case vocabularies with word ends, which drop white space.

    No token of theirs spans a blank or line break, so whatever stands between two is encoded once.
    Plain words, which are most of a text, are merged by ``tiktoken`` with a zero byte as their end;
    anything else goes to ``tokenizers``.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        symbols, end = _byte_symbols(), spec["model"]["end_of_word_suffix"]
        special = {t["content"] for t in spec["added_tokens"]}
        # Special tokens aren't lower-cased, and Python alone writes a capital sigma in two ways.
        self.case_matters = {t[:2] for t in special} | {"\u03a3"}
        ranks = {bytes(symbols[c] for c in piece.removesuffix(end)) + b"\0" * piece.endswith(end): i
                 for piece, i in spec["model"]["vocab"].items() if piece not in special}
        self.tokenizer = Tokenizer.from_file(path)
        self.merger = tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        if word.isalpha() and word.islower() and max(word) <= LAST_LATIN:
            ids = np.array(self.merger.encode_ordinary(word + "\0"), "<u4").tobytes()
        elif word[-1:] in SENTENCE_MARKS and word[:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of one text; null and empty texts have none."""
        text = (text or "").replace("\n", " ")
        if not any(t in text for t in self.case_matters):
            text = text.lower()
        return b"".join(map(self.__getitem__, text.split(" ")))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker and vocabulary file."""
    return WordEncoder(path)


@lru_cache(maxsize=2)
def encoder(path: str) -> TokenEncoder:
    """One encoder per Python worker and vocabulary file."""
    return TokenEncoder(path)
