"""The Jaccard join against a comparison of all pairs.  All texts are made up."""

import random
import re

import numpy as np
import pytest

from tripflow.llm import jaccard_join


def expected_components(rows, words=5, percent=80):
    sets = []
    for _, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(found[i : i + words]) for i in range(len(found) - words + 1)} or ({tuple(found)} if found else set())
        sets.append(runs)
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    ids = {}
    for i, (doc_id, _) in enumerate(rows):
        ids.setdefault(find(i), []).append(doc_id)
    smallest = {k: min((d for d in v if d is not None), default=None) for k, v in ids.items()}
    return sorted(((d, len(s), smallest[find(i)]) for i, ((d, _), s) in enumerate(zip(rows, sets))), key=repr)


def edited_copies(rng, base, copies, most):
    """Copies of a text with up to ``most`` words replaced."""
    for _ in range(copies):
        words = list(base)
        for _ in range(rng.randint(0, most)):
            words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
        yield " ".join(words)


@pytest.mark.parametrize("small_groups", [False, True])
def test_equals_a_comparison_of_all_pairs(spark, monkeypatch, small_groups):
    """Families of copies around the limit of similarity, and texts that share one passage."""
    if small_groups:
        monkeypatch.setattr(jaccard_join, "GROUP_SETS", 16)
        monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 5)
    rng = random.Random(7)
    texts = [None, "", " \t\n", "One two", "one  TWO", "one two three", "\x1c", "é É", "é é"]
    for length, copies, most in ((30, 40, 2), (120, 80, 9), (60, 40, 5), (8, 12, 1)):
        texts += edited_copies(rng, [f"w{rng.randrange(10**6)}" for _ in range(length)], copies, most)
    passage = " ".join(f"p{i}" for i in range(40))
    texts += [passage + " " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.choice([3, 9, 12, 60]))) for _ in range(60)]
    texts += rng.choices(texts, k=60)
    rng.shuffle(texts)
    rows = [(i if i % 17 else None, text) for i, text in enumerate(texts)] + [(5, texts[5])]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n int, digest string")
    got = sorted((tuple(r) for r in jaccard_join.similar_documents(frame).collect()), key=repr)
    assert got == expected_components(rows)


def test_pairs_of_random_sets():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 60, 40)
    sets = sorted((np.unique(np.where(rng.random(40) < 0.1, rng.integers(0, 60, 40), base)) for _ in range(300)), key=len)
    got = {(i, int(j)) for i, js in jaccard_join.similar_pairs(sets, 80) for j in js}
    expected = {
        (i, j) for j, b in enumerate(sets) for i, a in enumerate(sets[:j])
        if 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))
    }
    assert got == expected and expected


def test_empty_table(spark):
    assert jaccard_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
