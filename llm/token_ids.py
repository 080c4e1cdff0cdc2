"""Token ids of many texts, each distinct piece of text encoded once.

The tokenizer drops white space and lower-cases, and never joins an ASCII
letter or digit with ASCII punctuation other than an apostrophe. So a text
may be cut there and at white space, and its ids are those of its pieces.
Most pieces repeat, and each process remembers the ones it has met. Texts
that spell out one of the tokenizer's special tokens are encoded whole.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from llm.words import SPACE_BYTES, lower_table, piece_hashes, spread, text_chunks, word_bounds

# A process forgets its pieces when it remembers so many, to bound its memory.
REMEMBERED_PIECES = 1_000_000
# Texts are cut into pieces in runs of about so many bytes.
RUN_BYTES = 500_000

_LOWER = lower_table(SPACE_BYTES)
# 1: ASCII letters and digits; 2: ASCII punctuation; 0: all that is never cut from its neighbours.
_CLASS = np.zeros(256, dtype=np.uint8)
_CLASS[33:127] = 2
_CLASS[[*range(48, 58), *range(65, 91), *range(97, 123)]] = 1
_CLASS[39] = 0

# Letters below this one stay single letters when the tokenizer normalises them.
_PLAIN_BEFORE = "\u0130"
_WORDS_AT_ONCE = 500

_encoders: dict[str, PieceEncoder] = {}


class PieceEncoder:
    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.special = [str(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.ends_word = np.zeros(self.vocabulary, dtype=bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        # Sorted hashes of the known pieces, each piece's number, and all their ids.
        self.hashes, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.starts = np.zeros(1 << 20, np.uint32), np.zeros(1 << 18, np.int64)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Encode new pieces; those of one word each go to the tokenizer as one text."""
        plain = [i for i, piece in enumerate(pieces) if piece.isalpha() and max(piece) < _PLAIN_BEFORE]
        other = sorted(set(range(len(pieces))).difference(plain))
        texts = [" ".join(pieces[i] for i in plain[k : k + _WORDS_AT_ONCE]) for k in range(0, len(plain), _WORDS_AT_ONCE)]
        encoded = [np.array(e.ids, dtype=np.uint32) for e in self.tokenizer.encode_batch_fast(texts + [pieces[i] for i in other], add_special_tokens=False)]
        words = np.concatenate([*encoded[: len(texts)], np.zeros(0, np.uint32)])
        sizes = np.r_[np.diff(np.r_[-1, np.flatnonzero(self.ends_word[words])]), [len(e) for e in encoded[len(texts) :]]].astype(np.int64)
        ids, k = np.concatenate([words, *encoded[len(texts) :]]), len(self.hashes)
        begin = int(self.starts[k])
        if begin + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(ids)), np.uint32)])
        if k + len(sizes) >= len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros(max(len(self.starts), len(sizes)), np.int64)])
        self.ids[begin : begin + len(ids)] = ids
        self.starts[k + 1 : k + 1 + len(sizes)] = begin + np.cumsum(sizes)
        fresh = np.zeros(len(sizes), dtype=np.int64)
        fresh[plain + other] = np.arange(k, k + len(sizes))
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.hashes, self.numbers = np.insert(self.hashes, at, hashes[order]), np.insert(self.numbers, at, fresh[order])

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        """The number of every piece, or -1."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        order = np.argsort(hashes)
        at = np.minimum(np.searchsorted(self.hashes, hashes[order]), len(self.hashes) - 1)
        numbers = np.empty(len(hashes), dtype=np.int64)
        numbers[order] = np.where(self.hashes[at] == hashes[order], self.numbers[at], -1)
        return numbers

    def encode(self, column: pa.Array, end_id: int | None = None) -> list[np.ndarray]:
        """The ids of every text of a column; ``end_id``, if given, closes each."""
        texts: list[np.ndarray] = []
        for _, data, starts in text_chunks(column, RUN_BYTES):
            letters, kind = _LOWER[data], _CLASS[data]
            cuts = np.zeros(len(data), dtype=bool)
            cuts[1:] = (kind[1:] ^ kind[:-1]) == 3
            first, last = word_bounds(letters, starts, cuts)
            inverse, found = pd.factorize(piece_hashes(letters, first, last))
            where = np.zeros(len(found), dtype=np.int64)
            where[inverse[::-1]] = np.arange(len(inverse))[::-1]
            if len(self.hashes) + len(found) > REMEMBERED_PIECES:
                self._forget()
            numbers = self._known(found)
            new = np.flatnonzero(numbers < 0)
            if len(new):
                raw = data.tobytes()
                spans = zip(first[where[new]].tolist(), last[where[new]].tolist(), strict=True)
                self._learn(found[new], [raw[a : b + 1].decode("utf-8", "replace") for a, b in spans])
                numbers = self._known(found)
            piece = numbers[inverse]
            begins, lengths = self.starts[piece], self.starts[piece + 1] - self.starts[piece]
            ids = self.ids[spread(begins, lengths)]
            ends = np.r_[0, np.cumsum(lengths)][np.searchsorted(first, starts)]
            texts += [ids[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        for token in self.special:
            for i in np.flatnonzero(pc.match_substring(column, token).fill_null(False).to_numpy(zero_copy_only=False)):
                texts[i] = np.array(self.tokenizer.encode(column[int(i)].as_py(), add_special_tokens=False).ids, dtype=np.uint32)
        if end_id is not None:
            texts = [np.append(ids, np.uint32(end_id)) for ids in texts]
        return texts


def piece_encoder(tokenizer_file: str) -> PieceEncoder:
    """This process's encoder for a tokenizer file."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = PieceEncoder(tokenizer_file)
    return _encoders[tokenizer_file]
