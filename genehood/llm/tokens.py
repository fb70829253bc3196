"""Token ids of whole texts, encoding each different word of a task only once.

Byte-pair tokenizers that first split a text at white space give a word, with the
blanks before it, the same ids wherever it stands. So a task keeps the ids of the
words it has met in sorted arrays, asks the tokenizer only for new words, and puts the
ids of the texts together from the arrays.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from genehood.llm.text_arrays import Words, hashes_of_spans

SLICE_BYTES = 1 << 20
_MOST_KNOWN = 1_000_000
_AT_ONCE = 256
# UTF-8 forms of the white space outside ASCII.
_WIDE_BLANKS = [chr(c).encode() for c in
                (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
_BLANKS = b" \t\n\v\f\r"
# Characters other than ASCII and Latin-1 letters: normal forms and lower case may have other lengths.
_MAY_CHANGE_LENGTH = re.compile("[^\\x00-\\x7fÀ-ÿ]")


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file, to be sent to tasks.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Encodes columns of texts to ids, for tokenizers whose tokens are strings of bytes.

    Strings of special tokens inside a text are ordinary text. The kept words are
    dropped when they grow too many, so memory stays bounded.
    """

    def __init__(self, tokenizer_json: str, word_end: str = "</w>") -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        # each character of a token's name stands for one byte of text
        self.token_bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for name, i in self.tokenizer.get_vocab().items():
            self.token_bytes[i] = len(name.removesuffix(word_end))
        self.keeps_blanks = self.token_bytes[self._whole(" a")].sum() == 2
        self._forget()

    def _forget(self) -> None:
        self.key = np.zeros(0, np.uint64)
        self.from_ = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _encode_parts(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many short texts, and how many each has.

        Texts are encoded side by side and told apart by the bytes their tokens stand
        for; where letters may change their length, each is encoded by itself.
        """
        sizes, ids = [], []
        between = b"" if self.keeps_blanks else b" "
        for some in self._groups(parts):
            joined = between.join(some).decode()
            if not _MAY_CHANGE_LENGTH.search(joined):
                got = self._whole(joined)
                ends = np.cumsum([len(p) for p in some])
                reached = np.concatenate([[0], np.cumsum(self.token_bytes[got])])
                cuts = np.searchsorted(reached, ends, side="right") - 1
                if reached[-1] == ends[-1] and np.array_equal(reached[cuts], ends):
                    sizes.append(np.diff(cuts, prepend=0))
                    ids.append(got)
                    continue
            each = [self._whole(p.decode()) for p in some]
            sizes.append(np.array([len(x) for x in each]))
            ids.extend(each)
        return np.concatenate(sizes), np.concatenate(ids)

    def _groups(self, parts: list[bytes]) -> Iterator[list[bytes]]:
        """Runs of parts that may stand side by side: each but the first begins with a blank
        and ends with a letter, where the tokenizer keeps blanks."""
        start = 0
        for i, part in enumerate(parts):
            alone = self.keeps_blanks and (part[0] not in _BLANKS or part[-1] in _BLANKS)
            if i > start and (alone or i - start == _AT_ONCE):
                yield parts[start:i]
                start = i
            if alone and part[-1] in _BLANKS:
                yield parts[i:i + 1]
                start = i + 1
        if start < len(parts):
            yield parts[start:]

    def _learn(self, keys: np.ndarray, parts: list[bytes]) -> None:
        sizes, ids = self._encode_parts(parts)
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, ids])
        to = np.searchsorted(self.key, keys)
        self.key = np.insert(self.key, to, keys)
        self.from_ = np.insert(self.from_, to, starts)
        self.size = np.insert(self.size, to, sizes)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where each text's ids start
        (and the end). Nulls have none."""
        words = Words(texts)
        data, at = words.data, words.at
        if self.keeps_blanks:
            starts, ends, keys = self._with_blanks(words)
        else:
            starts, ends, keys = words.start, words.end, words.hash
        different, first, which = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.key) + len(different) > _MOST_KNOWN:
            self._forget()
        there = np.searchsorted(self.key, different)
        new = np.ones(len(different), bool)
        inside = there < len(self.key)
        new[inside] = self.key[there[inside]] != different[inside]
        if new.any():
            raw = data.tobytes()
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
            self._learn(different[new], [raw[a:b] for a, b in spans])
            there = np.searchsorted(self.key, different)
        sizes, sources = self.size[there][which], self.from_[there][which]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(sources - bounds[:-1], sizes) + np.arange(bounds[-1])]
        text_starts = bounds[np.searchsorted(starts, at)] if len(starts) else np.zeros(len(at), np.int64)
        text_starts[-1] = bounds[-1]
        return self._with_wide_blanks(data, words, ids, text_starts)

    @staticmethod
    def _with_blanks(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words with the blanks before them, and the blanks at the ends of texts: where they
        start and end, and their hashes."""
        at, last = words.at, words.end[words.first[1:] - 1] if len(words.end) else np.zeros(0, np.int64)
        tails = at[1:][(np.diff(at) > 0) & ~np.isin(at[1:], last)]
        ends = np.insert(words.end, np.searchsorted(words.end, tails), tails)
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)[:len(ends)]
        return starts, ends, hashes_of_spans(words.data, starts, ends)

    def _with_wide_blanks(self, data: np.ndarray, words: Words, ids: np.ndarray,
                          text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encodes texts anew where white space outside ASCII stands before a blank: there
        the tokenizer may join the two."""
        odd = np.zeros(len(words.end), bool)
        for blank in _WIDE_BLANKS:
            hit = words.end - words.start >= len(blank)
            for back, byte in enumerate(reversed(blank), 1):
                hit = hit & (data[words.end - back] == byte)
            odd |= hit
        if not odd.any():
            return ids, text_starts
        pieces = [ids[a:b] for a, b in zip(text_starts[:-1], text_starts[1:])]
        for text in np.unique(np.searchsorted(words.at, words.start[odd], side="right") - 1):
            own = data[words.at[text]:words.at[text + 1]].tobytes().decode()
            pieces[text] = self._whole(own)
        return np.concatenate(pieces), np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
