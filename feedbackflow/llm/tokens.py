"""Token ids of the public 50k byte-level BPE vocabulary, with words looked up in a cache."""

from __future__ import annotations

import base64
import functools
import os
import re

import numpy as np
import tiktoken

RANKS_FILE = "byte_bpe_50k.tiktoken"
# How this vocabulary's tokenizer splits a text before it merges bytes.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
# The one added token of the vocabulary's tokenizer; its string is never split.
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50256
# At most so many words are remembered, and none longer than so many characters.
CACHE_SIZE, LONGEST_CACHED = 400_000, 50

_SPACE_RUN = re.compile(r"\s\s")


class TokenIds:
    """Little-endian 32-bit ids of a text.

    Between single white-space characters, tokens depend on their word alone, so words are looked
    up. Texts with longer runs of white space are encoded as a whole.
    """

    def __init__(self, folder: str):
        with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
            ranks = {base64.b64decode(t): int(i) for t, i in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN,
                                           mergeable_ranks=ranks, special_tokens={})
        self._after_space = _Cache(lambda word: self._encode(" " + word))
        self._at_start = _Cache(self._encode)
        self._line_end = self._encode("\n")
        self._end_of_text = np.array([END_OF_TEXT_ID], "<u4").tobytes()

    def _encode(self, text: str) -> bytes:
        return np.array(self._encoding.encode_ordinary(text), "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        if END_OF_TEXT in text:
            return self._end_of_text.join(map(self, text.split(END_OF_TEXT)))
        if _SPACE_RUN.search(text):
            return self._encode(text)
        lines = []
        for line in text.split("\n"):
            first, *words = line.split(" ")
            lines.append(self._at_start[first] + b"".join(map(self._after_space.__getitem__, words)))
        return self._line_end.join(lines)


class _Cache(dict):
    def __init__(self, make):
        super().__init__()
        self._make = make

    def __missing__(self, word: str) -> bytes:
        if len(word) > LONGEST_CACHED:
            return self._make(word)
        if len(self) >= CACHE_SIZE:
            self.clear()
        ids = self[word] = self._make(word)
        return ids


@functools.lru_cache(maxsize=1)
def token_ids(folder: str) -> TokenIds:
    """The tokenizer in ``folder``, read once in each process."""
    return TokenIds(folder)
