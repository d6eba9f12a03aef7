"""Mined phrases against counting every phrase of every text."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from strata.llm import collocations as mining

SCHEMA = "doc_id long, lang string, text string, phrase string, n long"


def count_all(rows, support, best):
    """Count all phrases of up to four words and rank them by the stated rules."""
    counts, sizes = defaultdict(Counter), Counter()
    for _, lang, text, *_ in rows:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    result = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if a >= support}
        around = Counter()
        for phrase, a in frequent.items():
            for k in range(2, len(phrase)):
                for i in range(len(phrase) - k + 1):
                    around[phrase[i : i + k]] = max(around[phrase[i : i + k]], a)
        ranked = []
        for phrase, a in frequent.items():
            if len(phrase) > 1 and not (phrase in around and 100 * around[phrase] >= 80 * a):
                score, k = min((2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        ranked.sort()
        result += [(lang, i + 1, p.decode(), -a, left, right, sizes[lang], -s) for i, (s, a, p, left, right) in enumerate(ranked[:best])]
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with common phrases, in two languages and in none."""
    draw = np.random.default_rng(5)
    words = ["New", "york", "city", "of", "é", "the", "x\ty", "hall", "São", "a.", "b,", "\n", "", "z!z"]
    texts = [" ".join(draw.choice(words, 300)) + " new york  city hall" * 5 for _ in range(60)]
    rows = [(k, ["en", "fr", None][k % 3], text, "x", 1) for k, text in enumerate(texts)]
    return [*rows, rows[0], rows[0], (90, "de", None, None, None), (91, "de", "", None, None), (92, "en", " \t.", None, None), (93, "en", "one two " * 40_000, None, None)]


@pytest.mark.parametrize("shard", [8_000_000, 4_000])
def test_mined_phrases_equal_a_full_count(spark, rows, monkeypatch, shard):
    monkeypatch.setattr(mining, "SHARD_WORDS", shard)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(12)
    assert sorted(map(tuple, mining.collocations(frame, 30, 50).collect())) == count_all(rows, 30, 50)


def test_a_crowded_filter_loses_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(mining, "FILTER_BITS", 15)
    assert sorted(map(tuple, mining.collocations(spark.createDataFrame(rows, SCHEMA), 12, 99).collect())) == count_all(rows, 12, 99)


def test_no_documents_have_no_phrases(spark):
    assert mining.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
