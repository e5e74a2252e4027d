"""Token ids of whole texts, encoded once per distinct word.

A byte-level BPE tokenizer first cuts a text into words; a word takes the blank
before it along and never reaches past the next one. So the ids of a text are the
ids of its words in order, and each distinct word of a batch needs encoding only
once. Texts where such a cut could change the result (runs of white space, rare
white space, openings of special tokens) are encoded whole by the tokenizer.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Distinct words a Python worker remembers; beyond it, only the latest batch's.
CACHE_WORDS = 300_000
#: Characters encoded at a time; one longer text is a batch of its own.
BATCH_CHARS = 6_000_000
#: Words in one text given to the tokenizer, which takes longer for each word of a very long text.
CALL_WORDS = 500

_WHOLE = re.compile("[\t\v\f\r\x1c-\x1f\x85\xa0  -     　]"
                    "|<\\|")


def tokenizer_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def batches(texts: Sequence[str | None], most: int = BATCH_CHARS) -> Iterator[slice]:
    """Slices of consecutive texts of at most ``most`` characters, one text at least."""
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size > most and i > begin:
            yield slice(begin, i)
            begin, size = i, len(text or "")
    if begin < len(texts):
        yield slice(begin, len(texts))


def _listed(values: pa.Array) -> list:
    """Python values by way of numpy, which makes them much faster than one by one."""
    return values.to_numpy(zero_copy_only=False).tolist()


def _binary(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of the ids between neighbouring bounds."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * ids.itemsize)
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(ids)])


class TextEncoder:
    """Encodes texts to arrays of ids, equal to the tokenizer's own result."""

    def __init__(self, path: str, cache_words: int = CACHE_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.dtype = np.dtype("<u2" if len(vocabulary) <= 1 << 16 else "<u4")
        # A word's first id starts with its blank or, at a line's start, is the line feed.
        self.opens = {mark: np.zeros(max(vocabulary.values()) + 1, bool) for mark in " \n"}
        for token, i in vocabulary.items():
            self.opens[" "][i] = token.startswith("Ġ")
            self.opens["\n"][i] = token.startswith("Ċ")
        self.cache_words = cache_words
        # Words that were encoded before, and the bytes of their ids.
        self.names = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_binary())

    def whole(self, *texts: str) -> np.ndarray:
        """Ids of texts, each encoded as a whole, end to end."""
        found = self.tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)
        return np.concatenate([np.array(text.ids, self.dtype) for text in found])

    def _learn(self, words: pa.Array, mark: str) -> pa.Array:
        """The ids' bytes of words, each with ``mark`` before it."""
        if not len(words):
            return self.ids[:0]
        names = _listed(words)
        ids = self.whole(*(mark + mark.join(names[i:i + CALL_WORDS]) for i in range(0, len(names), CALL_WORDS)))
        starts = np.flatnonzero(self.opens[mark][ids])
        if len(starts) != len(names):
            raise ValueError("the tokenizer does not cut texts into words at white space")
        return _binary(ids, np.append(starts, len(ids)))

    def _cores(self, names: pa.Array) -> pa.Array:
        """The ids' bytes of distinct words; those not in the cache are encoded and put there."""
        at = pc.index_in(names, self.names)
        missing = pc.is_null(at)
        new = names.filter(missing)
        if len(self.names) + len(new) > self.cache_words:
            known = at.drop_null()
            self.names, self.ids = self.names.take(known), self.ids.take(known)
            at = pc.replace_with_mask(at, pc.invert(missing), pa.array(np.arange(len(known), dtype=np.int32)))
        opening = pc.starts_with(new, "\n")
        alone = pc.equal(new, "\n")
        groups = [new.filter(pc.invert(opening)), new.filter(pc.and_not(opening, alone)), new.filter(alone)]
        learned = [self._learn(groups[0], " "), self._learn(pc.utf8_slice_codeunits(groups[1], 1), "\n"),
                   pa.array([self.whole("\n").tobytes()] * len(groups[2]), pa.large_binary())]
        group = np.add(opening, alone, dtype=np.int32)
        place = np.empty(len(new), np.int32)
        place[np.argsort(group, kind="stable")] = len(self.names) + np.arange(len(new))
        self.names = pa.concat_arrays([self.names, *groups])
        self.ids = pa.concat_arrays([self.ids, *learned])
        return self.ids.take(pc.replace_with_mask(at, missing, pa.array(place)))

    def _words(self, words: pa.Array) -> pa.Array:
        """The ids' bytes of distinct words; full stops and commas after a letter stand apart."""
        cores = pc.utf8_rtrim(words, ".,")
        cores = pc.if_else(pc.match_substring_regex(cores, r"\pL$"), cores, words)
        coded = cores.dictionary_encode()
        out = self._cores(coded.dictionary).take(coded.indices)
        cut = pc.not_equal(pc.binary_length(cores), pc.binary_length(words))
        if not pc.any(cut).as_py():
            return out
        ends = pc.struct_field(pc.extract_regex(words.filter(cut), "(?P<end>[.,]+)$"), "end").dictionary_encode()
        tails = pa.array([self.whole(end).tobytes() for end in ends.dictionary.to_pylist()], pa.large_binary())
        return pc.replace_with_mask(out, cut, pc.binary_join_element_wise(
            out.filter(cut), tails.take(ends.indices), pa.scalar(b"", pa.large_binary())))

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Ids of each text (null: none), as small unsigned integers."""
        return self._encode(texts, rare=False)

    def _encode(self, texts: Sequence[str | None], rare: bool) -> list[np.ndarray]:
        """``rare``: whether some texts may hold characters that forbid the cut into words."""
        out: list[np.ndarray] = [np.empty(0, self.dtype)] * len(texts)
        simple, lines = [], []
        for i, text in enumerate(texts):
            if not text:
                continue
            # Each line's first word carries the line feed before it, the text's first word too.
            line = "\n" + text.replace("\n", " \n")
            if line[-1] == " " or "  " in line or "\n " in line or rare and _WHOLE.search(text):
                out[i] = self.whole(text)
            else:
                simple.append(i)
                lines.append(line)
        if not simple:
            return out
        lists = pc.split_pattern(pa.array(lines, pa.large_string()), " ")
        coded = lists.flatten().dictionary_encode()
        if not rare and _WHOLE.search("".join(_listed(coded.dictionary))):
            return self._encode(texts, rare=True)
        ids = self._words(coded.dictionary).take(coded.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
        flat = np.frombuffer(ids.buffers()[2], self.dtype, int(ends[-1]) // self.dtype.itemsize)
        ends = (ends // self.dtype.itemsize).tolist()
        for i, a, b in zip(simple, ends[:-1], ends[1:], strict=True):
            out[i] = flat[a + 1:b]  # without the line feed put before the text
        return out


@functools.lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file; a Python worker keeps it, and its words, for later tasks."""
    return TextEncoder(path)
