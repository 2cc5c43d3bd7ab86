"""Tokenise many texts with a byte-level BPE tokenizer, encoding each distinct piece of text once.

A byte-level tokenizer splits a text before it merges bytes, and it never looks
back across a split. Some splits can be told from single bytes: before white
space that follows a visible character, and between an ASCII letter and the
punctuation or digits beside it. Texts are cut there, each distinct cut is
encoded by the tokenizer, and the texts' ids are put together from the cuts'.
"""

from __future__ import annotations

import os

import numpy as np

from runsight.llm import textarrays as ta

#: Distinct pieces that a worker remembers, about 40 bytes each; beyond it the memory starts anew.
CACHED_PIECES = 2_000_000

_ASCII = np.arange(256) < 128
_SOLID = ta.SPACED & _ASCII
_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_MARK = _SOLID & ~_LETTER
#: Byte-level vocabularies write each byte as a printable character: its own if it has one, else the next from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_AS_CHARACTER = {b: b for b in _PRINTABLE} | {b: 0x100 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
#: Letters up to here have been letters in every version of Unicode in use.
_LAST_LATIN = "\u024f"
#: Bytes that can't begin a white-space character.
_VISIBLE = ta.SPACED & ~np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


def piece_starts(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing their tokens, row edges included."""
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        before, here, after = data[:-2], data[1:-1], data[2:]
        solid, mark, letter = _SOLID[before], _MARK[before], _LETTER[here]
        space = (~ta.SPACED[here] & solid) | ((here == 0x20) & (before >= 0x80) & _VISIBLE[after])
        marks = (_LETTER[before] & _MARK[here]) | (mark & (before != ord("'")) & letter)
        lines = solid & (here == 0x0A) & _SOLID[after]
        cut[1:-2] = space | marks
        cut[2:-1] |= lines
    cut[edges] = True
    return np.flatnonzero(cut[:-1])


class CachedTokenizer:
    """Gives what ``encode_batch(texts, add_special_tokens=False)`` of the tokenizer in ``path`` gives."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of each text's ids."""
        ids, merge = [None] * len(texts), self.tokenizer.model.tokenize
        for k, text in enumerate(texts):
            word = text[1:] if text[:1] == " " else text
            # A word is not split further, so its bytes can be merged at once.
            if word.isalpha() and max(word) <= _LAST_LATIN:
                ids[k] = [t.id for t in merge(text.encode().decode("latin-1").translate(_AS_CHARACTER))]
        rest = [k for k, x in enumerate(ids) if x is None]
        for k, e in zip(rest, self.tokenizer.encode_batch_fast([texts[k] for k in rest], add_special_tokens=False)):
            ids[k] = e.ids
        return np.array([x for some in ids for x in some], np.uint32), np.array([len(x) for x in ids], np.int32)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        if len(self.hashes) + len(hashes) > CACHED_PIECES:
            self._forget()
        ids, sizes = self._encode(pieces)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.ids = np.concatenate([self.ids, ids])

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes), bool)
        return self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)] == hashes

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows that ``offsets`` bound, in a row, and the number of each row's ids."""
        edges, data = offsets - offsets[0], data[offsets[0] : offsets[-1]]
        raw = data.tobytes()
        if any(s in raw for s in self.special):
            return self._encode([raw[a:b].decode() for a, b in zip(edges[:-1], edges[1:])])
        starts = piece_starts(data, edges)
        ends = np.append(starts[1:], len(data))
        distinct, sample, which = np.unique(
            ta.slice_hash(ta.prefix_hash(data, ta.BYTE_CODES), starts, ends), return_index=True, return_inverse=True
        )
        new = np.flatnonzero(~self._known(distinct))
        if len(self.hashes) + len(new) > CACHED_PIECES:
            self._forget()
            new = np.arange(len(distinct))
        if len(new):
            self._learn(distinct[new], [raw[a:b].decode() for a, b in zip(starts[sample[new]], ends[sample[new]])])
        at = np.searchsorted(self.hashes, distinct)[which]
        sizes = self.sizes[at].astype(np.int64)
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.starts[at] - total[:-1], sizes) + np.arange(total[-1])]
        return ids, np.diff(total[np.searchsorted(starts, edges)])
