"""Fast exact tokenization of whole Arrow columns with the tokenizers library.

Tokenizers of this kind first split a text and then encode every part by itself,
so a text can be cut where such a split is certain: before white space, and
between an ASCII letter and ASCII punctuation. Each distinct part of a block is
encoded once, by the library, and parts met before come from a bounded memory.
Where the tokenizer itself ignores case or the kind of white space, these are
made equal first, so that more parts are known. A text that holds the name of an
added token, such as ``</s>``, is encoded whole, as the library reads such names
before it splits.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.llm import arrays

BLOCK = 1 << 22  # text bytes encoded at a time
KNOWN = 1_500_000  # distinct parts remembered in one Python worker

_SPACE, _LETTER, _SIGN, _PLAIN = (np.zeros(256, bool) for _ in range(4))
_SPACE[[0x20, 9, 10, 11, 12, 13]] = True
_PLAIN[0x21:0x7F] = True
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_SIGN[0x21:0x7F] = True
_SIGN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = False


def _cuts(data: np.ndarray) -> np.ndarray:
    """Mask of the bytes at which a new part may start."""
    cut = np.zeros(len(data), bool)
    if len(data) > 2:
        before = _PLAIN[data[:-1]]
        # After a two-byte character too, but those led by C2 may be white space themselves.
        before[1:] |= (data[1:-1] >= 0x80) & (data[1:-1] < 0xC0) & (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
        cut[1:] = (_SPACE[data[1:]] & before) | (_SIGN[data[1:]] & _LETTER[data[:-1]])
    return cut


class Encoder:
    """Token ids of texts by one tokenizer file."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        names = [token.content.split() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.names = "|".join(r"\s+".join(map(re.escape, name)) if name else r"\s" for name in names)
        self.size = self.tokenizer.get_vocab_size()
        rules = json.loads(self.tokenizer.to_str())["normalizer"] or {}
        rules = rules.get("normalizers", [rules])
        self.lower = any(rule.get("type") == "Lowercase" for rule in rules)
        self.one_space = any(rule.get("pattern") == {"Regex": r"\s+"} and rule["content"] == " " for rule in rules)
        self._forget()

    def _forget(self) -> None:
        self.parts = pa.array([], pa.large_string())
        self.ids, self.starts = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _folded(self, block: np.ndarray) -> np.ndarray:
        """The block with what the tokenizer does not tell apart made equal, byte for byte."""
        if self.lower:
            capital = (block >= 0x41) & (block <= 0x5A)
            capital[:-1] &= block[1:] < 0x80  # an accent that follows may join with capitals only
            block = np.where(capital, block + np.uint8(0x20), block)
        return np.where(_SPACE[block], np.uint8(0x20), block) if self.one_space else block

    def _places(self, parts: pa.Array) -> np.ndarray:
        """Where the parts' ids are remembered, after encoding those not met before."""
        if len(self.parts) + len(parts) > KNOWN:
            self._forget()
        place = pc.index_in(parts, value_set=self.parts)
        new = parts.filter(pc.is_null(place))
        if len(new):
            encoded = [x.ids for x in self.tokenizer.encode_batch_fast(new.to_numpy(zero_copy_only=False).tolist(), add_special_tokens=False)]
            ends = self.starts[-1] + np.cumsum([len(x) for x in encoded])
            fresh = np.fromiter(chain.from_iterable(encoded), np.uint32)
            self.ids, self.starts = np.concatenate([self.ids, fresh]), np.concatenate([self.starts, ends])
            first = len(self.parts)
            self.parts = pa.concat_arrays([self.parts, new])
            place = place.to_numpy(zero_copy_only=False)
            place[np.isnan(place)] = np.arange(first, len(self.parts))
            return place.astype(np.int64)
        return place.to_numpy(zero_copy_only=False).astype(np.int64)

    def encode(self, column: pa.Array):
        """For each block of texts: its range of rows, all ids, and where each text's ids start."""
        data, starts = arrays.buffers(column)
        named = np.zeros(len(column), bool)
        if self.names:
            named = np.asarray(pc.match_substring_regex(column, self.names, ignore_case=True).fill_null(False))
        for at, to in arrays.blocks(starts, BLOCK):
            plain, begin = data[starts[at] : starts[to]], starts[at : to + 1] - starts[at]
            block = self._folded(plain)
            cut = _cuts(block)
            if named[at:to].any():
                whole = np.repeat(named[at:to], np.diff(begin))
                block, cut = np.where(whole, plain, block), cut & ~whole
            cut[begin[:-1][begin[:-1] < len(block)]] = True
            edges = np.append(np.flatnonzero(cut), len(block))
            parts = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(block))
            coded = parts.dictionary_encode()
            place = self._places(coded.dictionary)[coded.indices.to_numpy()]
            lengths = (self.starts[1:] - self.starts[:-1])[place]
            ends = np.concatenate([[0], np.cumsum(lengths)])
            ids = self.ids[np.repeat(self.starts[place] - ends[:-1], lengths) + np.arange(ends[-1])]
            yield at, to, ids, ends[np.searchsorted(edges, begin)]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file; kept between tasks."""
    return Encoder(path)
