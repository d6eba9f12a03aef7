"""Toxic documents by compression distance.

Two zstandard dictionaries are made from labelled texts: one of the words that
ordinary texts use most or that look like telling ones, and one that has these and the words that recur in
toxic texts but hardly in ordinary ones.  A window of a text that the toxic
dictionary makes shorter, by more bytes than chance explains, speaks for
toxicity.  Windows hold one word each, framed by spaces to a fixed least width:
over longer windows, the savings on ordinary words drown those on a slur.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from strata.llm.labelled import Score, labelled_texts, passing, rising_rates, scored
from strata.llm.tables import read

FOLDS, FOLD = 4, 2
WORD = re.compile(r"[^\W\d_]+")
CARRIER = "|q#7Zk~x9@Vw|"
SAMPLE_ROWS = 12_000
ORDINARY_WORDS = 2000
#: A word or stem is telling if its share of ordinary texts is this many times
#: smaller, if the likelihood ratio of the two shares is so large, and if this
#: share of toxic texts has it.
CONTRAST, EVIDENCE, SUPPORT = 20, 32, 0.012
#: Share of ordinary texts from which on a word that only looks like a telling one is taken for ordinary.
#: Of five limits, this one predicts best in cross-validation within the training rows.
ALIKE = 0.001
STEM = range(4, 9)
CACHE_WORDS = 200_000


def _window(word: str) -> str:
    return f"    {word}|"


def _compressor(content: str) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict((content + CARRIER).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    parameters = zstandard.ZstdCompressionParameters(
        window_log=16, hash_log=16, chain_log=16, min_match=5, strategy=zstandard.STRATEGY_DFAST,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0,
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


class CompressionDistance:
    """What the toxic dictionary saves on a text's best window: bytes, times
    the share of the word that they make up."""

    def __init__(self, ordinary: str, toxic: str) -> None:
        self.contents = ordinary, toxic
        self._open()

    def _open(self) -> None:
        ordinary, toxic = self.contents
        self._plain, self._toxic = _compressor(ordinary), _compressor(ordinary + toxic)
        self._known: dict[str, float] = {}

    def __getstate__(self):
        return self.contents

    def __setstate__(self, contents):
        self.contents = contents
        self._open()

    def savings(self, text: str | None) -> float:
        best, known = 0.0, self._known
        for word in set(WORD.findall((text or "").lower())):
            saved = known.get(word)
            if saved is None:
                if len(known) >= CACHE_WORDS:
                    known.clear()
                window = (CARRIER + _window(word)).encode()
                saved = max(0, len(self._plain.compress(window)) - len(self._toxic.compress(window)))
                saved = known[word] = saved * saved / len(word)
            if saved > best:
                best = saved
        return best


def _distinct(texts: Iterable[str | None]) -> Iterator[set[str]]:
    """The words of each text; of texts with the very same words, one counts."""
    seen = set()
    for text in texts:
        words = set(WORD.findall((text or "").lower()))
        key = blake2b(" ".join(sorted(words)).encode(), digest_size=16).digest()
        if words and key not in seen:
            seen.add(key)
            yield words


def _stems(words: set[str]) -> set[str]:
    """Beginnings of words, marked with ``*``."""
    return {w[:n] + "*" for w in words for n in STEM if len(w) > n}


def fit(sample: pa.Table) -> tuple[CompressionDistance, np.ndarray, np.ndarray]:
    """Dictionaries, and the rate of toxic texts by what a text saves."""
    label, texts = sample["label"].to_numpy().astype(int), sample["text"]
    toxic: Counter[str] = Counter()
    n_toxic = n_plain = 0
    for words in _distinct(texts.filter(pa.array(label == 1, pa.bool_())).to_pylist()):
        n_toxic += 1
        toxic.update(words | _stems(words))
    # Only what toxic texts share is looked up in ordinary ones, which keeps the counts small.
    shared = {unit: n for unit, n in toxic.items() if n > max(2, SUPPORT * n_toxic)}
    del toxic
    plain: Counter[str] = Counter()
    common: Counter[str] = Counter()
    for words in _distinct(texts.filter(pa.array(label == 0, pa.bool_())).to_pylist()):
        n_plain += 1
        common.update(words)
        plain.update((words | _stems(words)) & shared.keys())
    telling = []
    for unit, n in sorted(shared.items()):
        contrast = (n / n_toxic) / ((plain[unit] + 0.5) / max(1, n_plain))
        if contrast > CONTRAST and 2 * n * np.log(contrast) > EVIDENCE:
            telling.append(unit.rstrip("*"))
    ordinary = sorted(common, key=lambda w: (-common[w], w))[:ORDINARY_WORDS]
    toxic_words = "".join(map(_window, telling))
    # Ordinary words that share letters with telling ones would save bytes as well, unless both dictionaries have them.
    model = CompressionDistance("".join(map(_window, ordinary)), toxic_words)
    known = {*ordinary, *telling}
    alike = [
        w for w, n in sorted(common.items())
        if n >= ALIKE * n_plain and w not in known and shared.get(w, 0) * n_plain <= n * n_toxic and model.savings(w)
    ]
    del common
    model = CompressionDistance("".join(map(_window, alike + ordinary)), toxic_words)
    if not len(label):
        return model, np.zeros(1), np.zeros(1)
    ends, rates = rising_rates(np.array([model.savings(t.as_py()) for t in texts]), label)
    return CompressionDistance(*model.contents), ends, rates


def toxicity_scorer(documents: DataFrame, labels: DataFrame) -> Score:
    """Learn from about ``SAMPLE_ROWS`` labelled texts at most, outside the held-out fold."""
    model, ends, rates = fit(labelled_texts(documents, labels, "toxic", FOLDS, FOLD, SAMPLE_ROWS))

    def score(batch: pa.RecordBatch) -> np.ndarray:
        saved = np.array([model.savings(t) for t in batch["text"].to_pylist()], dtype=float)
        return rates[np.maximum(np.searchsorted(ends, saved, side="right") - 1, 0)]

    return score


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.3 on).

    Nothing but the whole ``text`` decides a score.  A NULL or empty text gets
    the score of a text without any telling window; without labels all scores
    are 0.  Repeated rows are scored each."""
    return scored(documents, toxicity_scorer(documents, labels), FOLDS, FOLD)


def without_toxic(documents: DataFrame, labels: DataFrame, limit: float = 0.3) -> DataFrame:
    """The documents, with all their columns, that score less than ``limit``: those not predicted toxic."""
    score = toxicity_scorer(documents, labels)
    return passing(documents, lambda batch: score(batch) < limit)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    return score_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"))
