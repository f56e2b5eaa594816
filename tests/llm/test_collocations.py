"""Collocations against a count of all phrases, and filters as exact round trips.  All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tripflow.llm import collocations
from tripflow.llm.quotient_filter import added_up, permuted, read_filter, restored, write_filter


@pytest.mark.parametrize("half", [3, 20, 32, 45, 63])
def test_filters_give_back_what_they_hold(half):
    rng = np.random.default_rng(half)
    left, right = (rng.integers(0, 1 << half, 3000, dtype=np.uint64) >> np.uint64(rng.integers(0, half)) for _ in range(2))
    mixed = permuted(left, right, half)
    assert all(np.array_equal(a, b) for a, b in zip(restored(*mixed, half), (left, right)))
    counts = rng.choice([1, 2, 254, 255, 10**12], 3000)
    expected = Counter()
    for key, n in zip(zip(*(m.tolist() for m in mixed)), counts.tolist()):
        expected[key] += n
    entries = added_up(*mixed, counts, half)
    for part in (entries, [e[:1] for e in entries], [e[-70:] for e in entries]):
        assert all(np.array_equal(a, b) for a, b in zip(read_filter(write_filter(*part, half), half), part))
    assert dict(zip(zip(entries[0].tolist(), entries[1].tolist()), entries[2].tolist())) == expected


def expected_collocations(rows, max_words, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, max_words + 1):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        ranked = []
        for p, a in candidates.items():
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            inside = any(len(q) > len(p) and 2 * b >= a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in candidates.items())
            if not inside:
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("max_words, part", [(3, 1 << 20), (4, 5)])
def test_equals_a_count_of_all_phrases(spark, monkeypatch, max_words, part):
    """Also with a dictionary in many parts, small filters and texts cut into segments."""
    monkeypatch.setattr(collocations, "DICTIONARY_WORDS", part)
    if part < 100:
        monkeypatch.setattr(collocations, "TASK_KEYS", 50)
        monkeypatch.setattr(collocations, "LEAST_SHARDS", 3)
        monkeypatch.setattr(collocations, "SEGMENT", 10)
    rng = random.Random(4)
    words = ["New", "york", "CITY", "é", "Éa", "a", "b", "c", "\x1c", "\xa0x", "of", "the", "日本"]
    rows = [(None, None), ("en", ""), ("xx", " \t\n. "), ("en", "new york city. " * 40), (None, "rare words here")]
    for _ in range(150):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "\t", "  ", ". ", ",", "\n", "\r\n"]) for _ in range(rng.randint(1, 40)))
        rows.append((rng.choice(["en", "en", "fr", "und", None]), text))
    frame = spark.createDataFrame([(*r, 1) for r in rows * 2], "lang string, text string, ids int")
    got = sorted(tuple(r) for r in collocations.collocations(frame, max_words, top=30).collect())
    assert got == expected_collocations(rows * 2, max_words, 10, 30) and len(got) > 50


def test_tables_without_frequent_words(spark):
    frame = spark.createDataFrame([("en", "one two")], "lang string, text string")
    assert collocations.collocations(frame).isEmpty() and collocations.collocations(frame.limit(0)).isEmpty()
