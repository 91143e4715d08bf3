"""Token ids of many texts at once, by the libraries that own the vocabularies.

Both classes offer the same: ``encode`` gives the ids of each of a list of texts, and
``tokens`` the bytes of every id.
"""

from __future__ import annotations

import json
import os
from array import array

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

# Splits like ``token_counts.PATTERN``, without going back over what a run has matched.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
LONG = 250_000  # characters; a run of white space several times as long exceeds tiktoken's stack


def byte_alphabet() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones
    stand for themselves, the others follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(0x100) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


class ByteLevelIds:
    """Ids of a byte-level tokenizer given by its JSON ``definition``.

    tiktoken encodes with the same vocabulary at several times the speed; very long
    texts go to the tokenizers library itself. With ``special`` False, the strings
    of special tokens are ordinary text.
    """

    def __init__(self, definition: str, special: bool = True):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores already
        parsed, letters = json.loads(definition), byte_alphabet()
        added = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, token)): rank
                 for token, rank in parsed["model"]["vocab"].items() if token not in added}
        self.fast = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self.slow = Tokenizer.from_str(definition)
        self.slow.encode_special_tokens = not special
        self.allowed = set(added) if special else set()
        self.tokens = [b""] * (1 + max([*ranks.values(), *added.values()]))
        for token, rank in [*ranks.items(), *((t.encode(), k) for t, k in added.items())]:
            self.tokens[rank] = token

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(self.slow.encode(t, add_special_tokens=False).ids, np.uint32) if len(t) > LONG else
                self.fast.encode_to_numpy(t, allowed_special=self.allowed, disallowed_special=()) for t in texts]


class PieceIds:
    """Ids of a sentencepiece ``model`` given as bytes. It puts a space before each text.

    Unless some piece reaches over the start of a word, words are encoded by themselves.
    The ids of a bounded number of short ones are remembered, so that frequent words are
    encoded once per worker.
    """

    limit = 500_000  # about 100 MB

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(self.pieces.get_piece_size())
        self.tokens = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(k) else p.replace("▁", " ").encode()
                       for k, p in zip(every, self.pieces.id_to_piece(list(every)), strict=True)]
        self.apart = not any(" " in t.decode(errors="replace").lstrip(" ") for t in self.tokens)
        self.words: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        # Neighbouring spaces may share a piece, and "▁" reads as a space: such texts are encoded whole.
        split = [t.split(" ") if t and self.apart and "▁" not in t else [""] for t in texts]
        split = [None if "" in words else words for words in split]
        new = list({w for words in split if words for w in words if w not in self.words})
        self.words.update(zip(new, (array("I", k).tobytes() for k in self.pieces.encode(new, num_threads=1)), strict=True))
        found = [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.uint32) if words else
                 np.array(self.pieces.encode(t), np.uint32) for t, words in zip(texts, split, strict=True)]
        if len(self.words) > self.limit or any(len(w) > 1000 for w in new):
            self.words.clear()
        return found


def blocks(texts: list[str], most: int = 1 << 21) -> list[slice]:
    """Cut a list of texts into runs of about ``most`` characters."""
    upto = np.cumsum([len(t) + 1 for t in texts])
    cuts = [0, *(1 + np.flatnonzero(np.diff(upto // most))).tolist(), len(texts)]
    return [slice(a, b) for a, b in zip(cuts, cuts[1:], strict=False) if a < b]
