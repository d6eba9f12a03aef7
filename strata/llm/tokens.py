"""Token ids of whole texts, with each distinct word encoded once."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from strata.llm.words import hash_spans, slices, utf8

#: Words kept between texts, in about 50 bytes each.
CACHE_WORDS = 1_000_000
#: Bytes of text that are looked up together.
LOOKUP_BYTES = 2 << 20
_shared: dict[int, tuple[Tokenizer, KnownWords]] = {}


def tokenizer_file(name: str) -> str:
    """The path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of some spans, one span after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


class KnownWords:
    """Words and their token ids in flat arrays, found by hash."""

    def __init__(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.order = np.zeros(0, np.int32)
        self.text, self.text_ends = np.zeros(0, np.uint8), np.zeros(1, np.int64)
        self.ids, self.id_ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash; -1 if it isn't known."""
        if not len(self.order):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.order) - 1)
        return np.where(self.hashes[at] == hashes, self.order[at], -1)

    def add(self, hashes: np.ndarray, words: list[bytes], ids: np.ndarray, sizes: np.ndarray) -> None:
        if len(self.order) + len(words) > CACHE_WORDS:
            self.__init__()
        count = len(self.order)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.order = np.insert(self.order, at, np.arange(count, count + len(words), dtype=np.int32))
        self.text = np.concatenate([self.text, np.frombuffer(b"".join(words), np.uint8)])
        self.text_ends = np.concatenate([self.text_ends, self.text_ends[-1] + np.cumsum([len(w) for w in words])])
        self.ids = np.concatenate([self.ids, ids])
        self.id_ends = np.concatenate([self.id_ends, self.id_ends[-1] + np.cumsum(sizes)])


def cut_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words start: at texts, and at single spaces between two characters that surely
    aren't white space.  Words go up to the next start."""
    cuts = np.flatnonzero(data == 32)
    cuts = cuts[(cuts > 2) & (cuts < len(data) - 1)]
    after, last, lead, first = data[cuts + 1], data[cuts - 1], data[cuts - 2], data[cuts - 3]
    # ASCII white space and controls; white space in UTF-8 begins with one of these bytes.
    wide = np.zeros(256, dtype=bool)
    wide[[0xC2, 0xE1, 0xE2, 0xE3]] = True
    sure = (after > 32) & (last > 32) & ~wide[after] & ((last < 128) | ~(wide[lead] | wide[first]))
    start = np.zeros(len(data) + 1, dtype=bool)
    start[cuts[sure]] = True
    start[offsets] = start[np.maximum(offsets, 1) - 1] = False
    start[offsets[:-1][offsets[1:] > offsets[:-1]]] = True
    return np.flatnonzero(start)


class WordEncoder:
    """Encodes texts as a ``tokenizers`` vocabulary file does, without special tokens.

    The pre-tokenizers of byte-level and of word-end BPE never join what a
    single space between two other characters separates.  So a text is cut
    there, and the library is asked once for each distinct word, which is kept
    for later texts.  Words are looked up by hash for a whole batch; their bytes are
    compared, and a text with a word that only shares its hash is encoded as a whole."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            self.vocabulary = file.read()

    def _open(self) -> tuple[Tokenizer, KnownWords]:
        key = hash(self.vocabulary)
        if key not in _shared:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            _shared[key] = Tokenizer.from_str(self.vocabulary), KnownWords()
        return _shared[key]

    @staticmethod
    def _ask(tokenizer: Tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each has.  A special token of the vocabulary, put
        between words, keeps them apart in one call."""
        special = tokenizer.get_added_tokens_decoder()
        mark, mark_id = next(((token.content, i) for i, token in special.items() if token.special), ("", -1))
        found, sizes = [], []
        for k in range(0, len(words), 4096):
            part = words[k : k + 4096]
            joined = mark.join(part)
            if mark and joined.count(mark) == len(part) - 1:
                (coded,) = tokenizer.encode_batch_fast([joined], add_special_tokens=False)
                ids = np.array(coded.ids, dtype=np.uint32)
                ends = np.flatnonzero(ids == mark_id)
                sizes.append(np.diff(ends, prepend=-1, append=len(ids)) - 1)
                found.append(np.delete(ids, ends))
            else:
                coded = [e.ids for e in tokenizer.encode_batch_fast(part, add_special_tokens=False)]
                sizes.append([len(ids) for ids in coded])
                found.append(np.array([i for ids in coded for i in ids], dtype=np.uint32))
        return np.concatenate(found), np.concatenate(sizes)

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; none for NULL."""
        column = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        batch = pa.RecordBatch.from_arrays([column], ["text"])
        return [ids for part in slices(iter([batch]), limit=LOOKUP_BYTES) for ids in self._encode(*utf8(part["text"]))]

    def _encode(self, data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        from pandas import factorize  # here, because Spark's driver would only hold it in memory

        tokenizer, known = self._open()
        starts = cut_words(data, offsets)
        ends = np.append(starts[1:], len(data))
        codes, hashes = factorize(hash_spans(data, starts, ends))
        at = known.find(hashes)
        if (at < 0).any():
            if len(known.order) + int((at < 0).sum()) > CACHE_WORDS:
                at[:] = -1
            new = np.flatnonzero(at < 0)
            new = new[np.argsort(hashes[new])]
            first = np.zeros(len(hashes), dtype=np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            whole = data.tobytes()
            words = [whole[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)]
            known.add(hashes[new], words, *self._ask(tokenizer, [word.decode() for word in words]))
            at = known.find(hashes)
        at = at[codes]
        lengths = ends - starts
        same = known.text_ends[at + 1] - known.text_ends[at] == lengths
        differs = known.text[np.minimum(spread(known.text_ends[at], lengths), len(known.text) - 1)] != data if len(data) else data
        text_of = np.searchsorted(offsets, starts, side="right") - 1
        unsure = {*text_of[~same].tolist(), *(np.searchsorted(offsets, np.flatnonzero(differs), side="right") - 1).tolist()}
        sizes = known.id_ends[at + 1] - known.id_ends[at]
        ids = known.ids[spread(known.id_ends[at], sizes)].astype("<u4").tobytes()
        bounds = 4 * np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, offsets)]
        coded = [ids[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
        for k in unsure:
            text = data[offsets[k] : offsets[k + 1]].tobytes().decode()
            coded[k] = np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return coded
