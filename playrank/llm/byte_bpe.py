"""Byte-level BPE vocabularies as arrays, and the merging of many symbol sequences at once."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

from playrank.llm.arrays import after_space, bytes_of, gather

#: How a byte-level vocabulary splits text before merging: contractions, then letters, digits or
#: other marks with an optional space before them, then white space.
PRETOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

NONE = np.iinfo(np.int32).max


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteVocabulary:
    """The merge table of a byte-level BPE vocabulary (a ``tokenizers`` JSON file) as arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        alphabet, vocab = _byte_alphabet(), spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        self.token_bytes = [b""] * self.size
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(alphabet[c] for c in token) if i not in self.special.values() else b""
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.byte_ids = np.array([vocab[c] for c in sorted(alphabet, key=alphabet.get)], np.int32)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = np.append(keys[order], -1), np.append(order, NONE).astype(np.int32)
        # Hash slots hold a pair's place among the keys, the last place (no pair) when empty, and
        # -1 where pairs collide.
        slots = self._slot(keys[order])
        self.slots = np.full(1 << 20, len(keys), np.int32)
        self.slots[slots] = np.arange(len(keys))
        self.slots[np.flatnonzero(np.bincount(slots, minlength=1 << 20) > 1)] = -1
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        self.split_special = (re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
                              if self.special else None)

    @staticmethod
    def _slot(pairs: np.ndarray) -> np.ndarray:
        return (pairs * 0x9E3779B1 >> 13) & ((1 << 20) - 1)

    def pretokenize(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Split words (``data[starts[i]:starts[i+1]]``, each with the white space before it) into
        the pieces that merge on their own; a special token is such a piece.

        Returns (bytes, piece offsets, first piece of each word, special id of each piece or -1).
        Words that start with white space and end without it split the same one after another as
        alone, so they go through the pattern together.
        """
        joined = data.tobytes()
        alone = np.ones(len(starts) - 1, bool)
        full = np.flatnonzero(starts[1:] > starts[:-1])
        alone[full] = after_space(data, starts[1:][full]) | ~after_space(data, starts[:-1][full] + 1)
        for token in self.special:
            at = joined.find(token.encode())
            while at >= 0:
                alone[np.searchsorted(starts, at, "right") - 1] = True
                at = joined.find(token.encode(), at + 1)
        order = np.concatenate((np.flatnonzero(~alone), np.flatnonzero(alone)))
        data, ends = gather(data, starts, order)
        whole = int((~alone).sum())
        pieces = PRETOKEN.findall(data[:ends[whole]].tobytes().decode("utf-8", "replace"))
        special = [(0, -1)]
        for i in range(whole, len(order)):
            parts = [data[ends[i]:ends[i + 1]].tobytes().decode("utf-8", "replace")]
            for k, part in enumerate(self.split_special.split(parts[0]) if self.split_special else parts):
                if k % 2:
                    special.append((len(pieces), self.special[part]))
                pieces += [part] if k % 2 else PRETOKEN.findall(part)
        data, piece_starts = bytes_of(pa.array(pieces, pa.large_string()))
        ids = np.full(len(pieces), -1, np.int32)
        for i, token in special[1:]:
            ids[i] = token
        # Back to the order of the words.
        first = np.searchsorted(piece_starts, ends)
        back = np.argsort(order)
        take, word_first = gather(np.arange(len(pieces)), first, back)
        data, piece_starts = gather(data, piece_starts, take)
        return data, piece_starts, word_first, ids[take]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols; NONE where the pair never merges."""
        pair = left.astype(np.int64) * self.size + right
        at = self.slots[self._slot(pair)]
        shared = np.flatnonzero(at < 0)
        at[shared] = np.searchsorted(self.keys[:-1], pair[shared])
        return np.where(self.keys[at] == pair, self.ranks[at], NONE)

    def merge(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge all sequences ``data[starts[i]:starts[i+1]]`` of bytes in step.

        In each step every unfinished sequence applies its own lowest-rank pair, wherever that
        pair stands in it (of overlapping places, the leftmost).  Sequences without a mergeable
        pair leave the working arrays.  Returns (token ids, sequence offsets).
        """
        n = len(starts) - 1
        sizes = np.diff(starts)
        symbols, owner = self.byte_ids[data], np.repeat(np.arange(n), sizes)
        slot = np.arange(len(data))  # where each symbol's first byte stands
        out = np.full(len(data), -1, np.int32)
        while len(symbols):
            ranks = np.full(len(symbols), NONE, np.int32)
            ranks[:-1] = np.where(owner[1:] == owner[:-1], self.rank(symbols[:-1], symbols[1:]), NONE)
            heads = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.minimum.reduceat(ranks, heads)
            lengths = np.diff(np.append(heads, len(symbols)))
            done = np.repeat(best == NONE, lengths)
            out[slot[done]] = symbols[done]
            hit = (ranks == np.repeat(best, lengths)) & ~done
            place = np.arange(len(hit))
            run = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), place, 0))
            hit &= (place - run) % 2 == 0
            symbols[hit] = self.merged[ranks[hit]]
            keep = ~done
            keep[1:] &= ~hit[:-1]
            symbols, owner, slot = symbols[keep], owner[keep], slot[keep]
        kept = out >= 0
        return out[kept], np.concatenate(([0], np.cumsum(kept, dtype=np.int64)))[starts]


@lru_cache(maxsize=4)
def byte_vocabulary(path: str) -> ByteVocabulary:
    """The vocabulary at ``path``, read once in each Python process."""
    return ByteVocabulary(path)
