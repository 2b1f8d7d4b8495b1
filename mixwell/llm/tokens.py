"""Token ids of whole text columns.

A tokenizer works on stretches of text between white space independently, and
always splits a letter from a punctuation mark.  Most stretches of a corpus have
occurred before.  Each distinct one is encoded once per Python worker and looked
up by its hash afterwards.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa

from mixwell.llm.packs import contains
from mixwell.llm.words import span_hashes, text_bytes, word_spans

#: White space beyond the ASCII kind, in UTF-8.
OTHER_SPACE = re.compile(
    rb"[\x1c-\x1f]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2(?:\x80[\x80-\x8a\xa8\xa9\xaf]|\x81\x9f)|\xe3\x80\x80"
)
_LETTER, _MARK = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK[[ord(c) for c in ".,;:!?"]] = True
#: Stands between stretches that are encoded in one go.
SEPARATOR = "\x01"
#: Distinct stretches that a worker remembers, and how many are encoded at once.
MEMORY, BATCH = 3_000_000, 4096

_ENCODERS: dict[tuple[str, bool], TextEncoder] = {}


class TextEncoder:
    """A tokenizer file of the ``tokenizers`` library with a memory.

    ``keep_space`` is for tokenizers that encode white space too; it then belongs
    to the stretch after it.  Names of special tokens in a text are ordinary text.
    """

    def __init__(self, path: str, keep_space: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.keep_space = keep_space
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.first = np.zeros(0, dtype=np.int64)
        self.count = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint16)

    def _stretches(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, ends = word_spans(data, bounds)
        if not len(data):
            return starts, ends
        split = np.concatenate([[False], _LETTER[data[:-1]] & _MARK[data[1:]], [False]])
        split[bounds] = False  # the next row starts here anyway
        marks = np.flatnonzero(split)
        if not self.keep_space:
            return tuple(np.sort(np.concatenate([x, marks]), kind="stable") for x in (starts, ends))
        # From the end of a word, or of a row, to the next one.
        cuts = np.unique(np.concatenate([ends, bounds, marks]))
        odd = {int(np.searchsorted(bounds, m.start(), side="right")) - 1 for m in OTHER_SPACE.finditer(data.tobytes())}
        for row in odd:  # texts with other white space stay whole
            cuts = cuts[(cuts <= bounds[row]) | (cuts >= bounds[row + 1])]
        return cuts[:-1], cuts[1:]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows, and the n+1 offsets of each row's ids."""
        data, bounds = text_bytes(column)
        starts, ends = self._stretches(data, bounds)
        codes = span_hashes(data, starts, ends)
        distinct, where, back = np.unique(codes, return_index=True, return_inverse=True)
        if len(self.known) > MEMORY:
            self._forget()
        new = np.flatnonzero(~contains(self.known, distinct))
        if len(new):
            self._learn(distinct[new], [data[starts[i] : ends[i]].tobytes().decode() for i in where[new].tolist()])
        at = np.searchsorted(self.known, distinct)[back]
        count = self.count[at]
        total = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(self.first[at] - total[:-1], count) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, bounds)]

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some stretches, joined, and how many each has."""
        if not self.keep_space:
            # One long text is much faster than many short ones.
            mark = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
            joined = f" {SEPARATOR} ".join([*texts, ""])
            ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, dtype=np.uint16)
            ends = np.flatnonzero(ids == mark[0]) if len(mark) == 1 else ids[:0]
            if len(ends) == len(texts):  # else a stretch holds the separator itself
                return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), dtype=np.uint16), np.fromiter(map(len, found), dtype=np.int64)

    def _learn(self, codes: np.ndarray, texts: list[str]) -> None:
        ids, counts = zip(*(self._encode_each(texts[i : i + BATCH]) for i in range(0, len(texts), BATCH)), strict=True)
        count = np.concatenate(counts)
        first = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate([self.ids, *ids])
        known = np.concatenate([self.known, codes])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.first = np.concatenate([self.first, first])[order]
        self.count = np.concatenate([self.count, count])[order]


def encoder(path: str, keep_space: bool) -> TextEncoder:
    """The worker's encoder for a tokenizer file of at most 65,536 ids."""
    if (path, keep_space) not in _ENCODERS:
        _ENCODERS[path, keep_space] = TextEncoder(path, keep_space)
    return _ENCODERS[path, keep_space]


def with_end(ids: np.ndarray, offsets: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end`` after each row."""
    rows = np.arange(len(offsets) - 1)
    out = np.full(len(ids) + len(rows), end, dtype=np.uint32)
    keep = np.ones(len(out), dtype=bool)
    keep[offsets[1:] + rows] = False
    out[keep] = ids
    return out, offsets + np.arange(len(offsets))


def tokenizer_file(name: str) -> str:
    """A file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
