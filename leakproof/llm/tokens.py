"""Byte-level BPE token ids of texts of any length."""

from __future__ import annotations

import base64
import re

import numpy as np

# How byte-level BPE vocabularies of this family split a text before merging.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
# Without any special token, tiktoken looks for an empty one at each character, which takes a third of its time.
UNUSED = "\0unused\0"
# The pattern's look-ahead takes a step back for each white-space character, so longer runs are cut out first.
LONG_RUN = 100_000
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_RUN)


class ByteTokenizer:
    """Encodes texts with a vocabulary of base64 tokens and their ranks, one a line.

    Strings that look like special tokens are ordinary text.
    """

    def __init__(self, ranks: bytes) -> None:
        import tiktoken

        self.tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.n_vocab = max(self.tokens.values()) + 1
        self._words, self._spaces = (
            tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=self.tokens, special_tokens={UNUSED: self.n_vocab})
            for name, pattern in (("words", PATTERN), ("spaces", r"\s+")))

    def encode(self, text: str) -> np.ndarray:
        parts, at = [], 0
        for run in _LONG_SPACE.finditer(text) if len(text) >= LONG_RUN else ():
            # The last character before a word belongs to what follows.
            end = run.end() - (run.end() < len(text))
            parts += [self._words.encode_to_numpy(text[at:run.start()], disallowed_special=()), self._spaces.encode_to_numpy(text[run.start():end])]
            at = end
        last = self._words.encode_to_numpy(text[at:], disallowed_special=())
        return np.concatenate([*parts, last]) if parts else last
