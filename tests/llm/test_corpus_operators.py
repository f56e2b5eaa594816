"""Corpus operators against brute force, exact round trips and odd rows.

All texts are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripflow.llm import jobs, katz, packing, simhash, toxicity, url_templates
from tripflow.llm.decontamination import merged_spans, words_of
from tripflow.llm.encoding import WordEncoder
from tripflow.llm.exact_dedup import exact_duplicates
from tripflow.llm.language import fit_languages, language, word_languages, word_marginals, words_of
from tripflow.llm.quality import estimate_prior, fit_quality, quality
from tripflow.llm.token_files import read_token_files, write_token_files
from tripflow.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, start string, ids int"
# Nulls, repeated rows, empty and long texts, ties, and columns that clash with the operators' own names.
ODD = [
    (1, "a b c d e f g", "en", "x", 1),
    (1, "a b c d e f g", "en", "x", 1),
    (2, "A  b c\nd e f g", None, None, None),
    (3, None, "en", None, 1),
    (4, "", None, "y", None),
    (None, " \t\n", None, None, None),
    (None, "one two", "fr", None, None),
    (5, "Ünïcödé's 12 <|endoftext|> " * 900, "fr", None, None),
    (6, "one", "fr", None, None),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


def ids_of(name, text, end):
    encoder = Tokenizer.from_file(jobs.vocabulary(name))
    encoder.encode_special_tokens = True
    return np.array([*encoder.encode(text or "", add_special_tokens=False).ids, end], "<u4").tobytes()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_encoder_equals_whole_text_encoding(name):
    with open(jobs.vocabulary(name), encoding="utf-8") as file:
        encoder = WordEncoder(file.read(), remembered=50)
    parts = ["a", "Word", "é", "'s", "'", " ", "  ", "\n", "12", ".", "!!", "İ", "Σ", "\u0301", "~", "日本", "\xa0", "\x1c"]
    chance = random.Random(3)
    for _ in range(2_000):
        text = "".join(chance.choices(parts, k=chance.randint(0, 12)))
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == np.array(whole, "<u4").tobytes(), text


def test_best_fit_takes_the_tightest_window():
    chance = random.Random(1)
    pieces = [(chance.randint(1, 99), i) for i in range(500)]
    got = packing.best_fit_decreasing(pieces, 100)
    rooms = []
    for size, _ in sorted(pieces, key=lambda p: -p[0]):
        fitting = [r for r in rooms if r >= size]
        if fitting:
            rooms.remove(min(fitting))
            rooms.append(min(fitting) - size)
        else:
            rooms.append(100 - size)
    assert sorted(room for room, _ in got) == sorted(rooms)
    assert sorted(p for _, window in got for p in window) == sorted(pieces)


def test_packing_holds_every_token_once(spark, odd):
    pieces = packing.pack_documents(odd, jobs.vocabulary("word_bpe_49k.json"), 64, buffer_tokens=500)
    rows = pieces.collect()
    windows = defaultdict(list)
    for row in rows:
        assert len(row.ids) == 4 * row.length
        windows[row.sequence_id].append((row.offset, row.length))
    for parts in windows.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
    long = b"".join(bytes(r.ids) for r in sorted((r for r in rows if r.doc_id == 5), key=lambda r: r.start))
    assert long == ids_of("word_bpe_49k.json", ODD[7][1], 1)
    assert sum(r.length for r in rows) == sum(len(ids_of("word_bpe_49k.json", r[1], 1)) // 4 for r in ODD)
    assert {len(r.ids) for r in packing.packed_windows(pieces, 64).collect()} == {256}
    assert packing.pack_documents(odd.limit(0), jobs.vocabulary("word_bpe_49k.json")).count() == 0


def test_token_files_round_trip(spark, odd):
    path = scratch_path(spark, "test-token-files")
    write_token_files(odd, path, jobs.vocabulary("byte_bpe_50k.json"))
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r[0] for r in ODD), key=lambda i: (i is not None, i))
    assert Counter(bytes(r.ids) for r in rows) == Counter(ids_of("byte_bpe_50k.json", r[1], 0) for r in ODD)
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])][:-1]
    one = read_token_files(spark, path, only=[6]).collect()
    assert [(r.doc_id, r.start) for r in one] == [(6, rows[-1].start)]
    empty = scratch_path(spark, "test-token-files")
    write_token_files(odd.limit(0), empty, jobs.vocabulary("byte_bpe_50k.json"))
    assert read_token_files(spark, empty).count() == 0


def test_exact_duplicates_and_a_second_batch(spark, odd):
    index = jobs.new_digest_index(spark)

    def decide(docs):
        return {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs, index).collect()}

    first = decide(odd)
    # Repeated rows are one document; of the empty texts the one with most white space stays.
    assert {(1, 1, 2, True), (3, None, 3, False), (4, None, 3, False), (None, None, 3, True)} <= first
    assert exact_duplicates(odd, index).count() == len(ODD) - 1
    assert decide(odd) == first
    later = spark.createDataFrame([(7, "abc defg" + " " * 90), (10, "new"), (11, "n e w")], "doc_id long, text string")
    assert decide(later) == {(7, 1, 1, False), (10, 11, 2, False), (11, 11, 2, True)}
    assert hashlib.sha256(b"abcdefg").hexdigest() in {r.text_sha256 for r in exact_duplicates(later, index).collect()}
    assert exact_duplicates(odd.limit(0), jobs.new_digest_index(spark)).count() == 0


def brute_components(values, budget):
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, x in enumerate(values):
            for j, y in enumerate(values):
                if (x ^ y).bit_count() <= budget and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_trie_join_finds_the_components_of_all_close_pairs(spark, monkeypatch):
    # A small limit makes the groups divide again and again.
    monkeypatch.setattr(simhash, "GROUP_LIMIT", 8)
    chance = random.Random(5)
    centres = [chance.getrandbits(64) for _ in range(12)]
    values = list({c ^ sum(1 << b for b in chance.sample(range(64), chance.randint(0, 5))) for c in centres for _ in range(15)})
    values.sort(key=lambda v: v - (1 << 64) if v >> 63 else v)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    found = {r.node: r.component for r in simhash.connected_components(links).collect()}
    expected = brute_components(values, 3)
    assert [found.get(v, v) for v in signed] == [signed[k] for k in expected]


def test_groups_divided_to_the_last_bits_lose_no_link(spark, monkeypatch):
    # Every group of two is divided again, down to masks that several coarser ones lead to.
    monkeypatch.setattr(simhash, "GROUP_LIMIT", 1)
    chance = random.Random(8)
    differences = [(37, 46, 55), *(chance.sample(range(64), 3) for _ in range(150))]
    values = []
    for bits in differences:
        values.append(chance.getrandbits(64))
        values.append(values[-1] ^ sum(1 << b for b in bits))
    values.sort(key=lambda v: v - (1 << 64) if v >> 63 else v)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    close = {(x, y) for x in values for y in values if x < y and (x ^ y).bit_count() <= 3}
    assert {tuple(sorted((r.a % (1 << 64), r.b % (1 << 64)))) for r in links} == close


def test_near_duplicates_of_odd_rows(spark, odd):
    rows = simhash.near_duplicates(odd).collect()
    assert len(rows) == len(ODD)
    found = defaultdict(set)
    for row in rows:
        found[row.doc_id].add((row.fingerprint, row.component_id))
    assert found[3] == found[4] == {(0, 3)} and found[1] == found[2] and len(found[1]) == 1
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


def test_katz_probabilities_sum_to_one(spark):
    train, words, unknown = ["a b a c", "b a b", "c c a", "a b", "d"] * 3, ["a", "b", "c", "d"], "never"
    some = [*words, unknown]
    probes = [None, *some, *(f"{x} {y}" for x in some for y in some)]
    rows = [(i, t, False) for i, t in enumerate(train)] + [(100 + i, t, True) for i, t in enumerate(probes)]
    scored = katz.katz_scores(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()
    found = {r.doc_id: r for r in scored}
    chance = {text: 10 ** found[100 + i].score for i, text in enumerate(probes)}
    counts = Counter(w for t in train for w in [*t.split(), "end"])
    tokens = sum(counts.values())
    own = katz.Unigrams(tokens, katz.histogram(np.array(list(counts.values()))))
    alone = {w: float(own.share(np.array([counts[w]]))[0]) for w in [*some, "end"]}
    assert sum(alone.values()) == pytest.approx(1)
    # After an unknown word the next one has its own share, which gives all other factors.
    begins = {unknown: chance[unknown] / alone["end"]}
    ends = {unknown: alone["end"]} | {w: chance[f"{unknown} {w}"] / begins[unknown] / alone[w] for w in words}
    begins |= {w: chance[w] / ends[w] for w in words}
    assert sum(begins.values()) + chance[None] == pytest.approx(1, abs=1e-5)
    for x in words:
        follows = [chance[f"{x} {y}"] / begins[x] / ends[y] for y in some]
        assert sum(follows) + ends[x] == pytest.approx(1, abs=1e-5)
    base = sum(math.log10((counts[w] + 1) / (tokens + len(counts) + 1)) for w in ["a", unknown, "end"])
    probe = found[100 + probes.index(f"a {unknown}")]
    assert probe.base_score == pytest.approx(base) and (probe.n_tokens, probe.n_known, probe.train_tokens) == (3, 2, tokens)


def test_backoff_weights_leave_exactly_the_unseen_share():
    seen, own, total = np.array([0.7, 1.0, 0.0]), np.array([0.4, 0.9, 0.0]), np.array([10, 4, 3])
    scale, back = katz.backoff(seen, own, total)
    assert np.allclose(seen * scale + back * (1 - own), 1)


def test_url_parts_and_rules(spark):
    cases = [
        ("https://A.Example.com/De/x?q#f", "a.example.com", "/De/x"), ("http://example.com", "example.com", ""),
        ("no scheme/x", "", ""), (None, "", ""), ("a://b?c/d", "b", ""), ("x://y.net/a://b", "y.net", "/a://b"),
    ]
    frame = spark.createDataFrame([(u,) for u, _, _ in cases], "url string")
    got = frame.select(url_templates.host_of(F.col("url")), url_templates.path_of(F.col("url"))).collect()
    assert [tuple(r) for r in got] == [(h, p) for _, h, p in cases]
    pages = [(i, f"http://h.test/{'spam' if i % 2 else 'docs'}/{i}") for i in range(60)] + [(None, None), (60, "http://sub.ok.test/spam/1")]
    labels = [(i, i % 2 == 0) for i in range(40)]
    judged = url_templates.judge_urls(
        spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(labels, "page_id long, wanted boolean"), {"ok.test/": "allow"}
    ).collect()
    found = {r.page_id: r for r in judged}
    assert len(judged) == len(pages)
    assert found[51].verdict == "block" and found[50].verdict == "allow" and found[51].template == "/spam/*"
    assert found[60].rule == "ok.test/" and found[60].verdict == "allow"


def test_each_of_many_equal_sections_is_judged_by_its_own_pages(spark):
    paths = [(f"/s{s}/{i}", s % 4 > 0) for s in range(100) for i in range(40)]
    # Sections that are half wanted as a whole, under the same names with opposite meaning.
    paths += [(f"/{a}/{b}/{i}", a == b) for a in "xy" for b in "xy" for i in range(150)]
    pages = spark.createDataFrame([("h.test", *p) for p in paths], "host string, path string, wanted boolean")
    found = {r.path: r for r in url_templates.path_templates(pages).collect()}
    assert len(found) == len(paths)
    assert [p for p, wanted in paths if (found[p].purity >= 0.5) != wanted] == []
    assert found["/s0/1"].template == "/s0#25/*" and found["/x/y/1"].template == "/x/y/*"


def test_templates_go_on_while_pages_differ(spark):
    paths = [(f"{'/a' * 11}/{'good' if i % 2 else 'bad'}/{i}", i % 2 == 1) for i in range(80)]
    paths += [("/a" * 9, True), *((f"{'/b' * 9}/{i}", None) for i in range(5))]
    pages = spark.createDataFrame([("h.test", *p) for p in paths], "host string, path string, wanted boolean")
    found = {r.path: r for r in url_templates.path_templates(pages).collect()}
    assert len(found) == len(paths)
    assert [p for p, wanted in paths[:80] if (found[p].purity >= 0.5) != wanted] == []
    alike = spark.createDataFrame([("h.test", f"{'/a' * 9}/{i}", True) for i in range(5)], pages.schema)
    assert {r.template for r in url_templates.path_templates(alike).collect()} == {"/*" * 8 + "/**"}


def test_negation_and_reports_govern_only_what_follows():
    grammar = toxicity.Grammar({"fool", "idiot"})
    cases = {
        "you will never be anything but a fool": "aimed insult", "you are never a fool": "denied",
        "fool that says nothing": "insult", "he said you are a fool": "reported", "kill time with you": None,
        "we will kill all of you": "threat", "we will not kill you": "denied", "ich werde dich töten": "threat",
        "te voy a matar": "threat", "tu es un idiot": "aimed insult", "du bist kein idiot": "denied",
    }
    assert {text: next((o for o, _ in grammar.clauses(text)), None) for text in cases} == cases


def test_learned_grammar_does_not_depend_on_partitions(spark, small_dir):
    docs, labels = (spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("documents", "labels"))
    first, second = (toxicity.fit_grammar(docs.repartition(n), labels) for n in (1, 7))
    assert first.insults == second.insults and np.array_equal(first.weights, second.weights) and first.bias == second.bias


def test_exact_duplicates_equal_brute_force(spark, monkeypatch):
    """Random short texts, a third of them equal, with and without texts that count as hot."""
    rng = np.random.default_rng(4)
    texts = ["a b" if rng.random() < 0.3 else "".join(rng.choice(list("ab \t"), rng.integers(0, 6))) for _ in range(300)]
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault("".join(text.split()), []).append((-len(text), i))
    expected = {(i, min(g)[1], len(g), i == min(g)[1]) for g in groups.values() for _, i in g}
    for share in (0.001, 0.2, 1.0):
        monkeypatch.setattr("tripflow.llm.exact_dedup.HOT_SHARE", share)
        found = exact_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), jobs.new_digest_index(spark))
        assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found.collect()} == expected


def test_prior_is_found_without_negatives():
    rng = np.random.default_rng(2)
    good, bad = rng.normal(1.5, 1, (6_000, 5)), rng.normal(-1.5, 1, (4_000, 5))
    for share in (0.3, 0.8):
        mixed = np.concatenate([good[3_000 : 3_000 + int(3_000 * share)], bad[: int(3_000 * (1 - share))]])
        assert abs(estimate_prior(good[:3_000], rng.permutation(mixed)) - share) < 0.06


def test_toxicity_clauses():
    grammar = toxicity.Grammar({"fool", "rott*"})
    assert [o for o, _ in grammar.clauses("You fool. Not a fool, he said fool! Rotten thing; I kill time")] == [
        "aimed insult", "denied", "reported", "insult",
    ]
    assert [o for o, _ in grammar.clauses("we will hurt them")] == ["threat"]
    assert grammar.score("a fool") > grammar.score("no fool") > grammar.score("") == grammar.score(None)


def test_classifiers_on_held_out_documents(spark, medium_dir):
    """Quality, toxicity and language are predicted well for documents they were not learned from."""
    labels = {r.doc_id: r for r in jobs.table(spark, medium_dir, "labels").collect()}
    languages = {r.doc_id: r.lang for r in jobs.table(spark, medium_dir, "documents").collect()}
    held = [r for r in jobs.identify_languages(spark, medium_dir).collect() if r.held_out]
    assert np.mean([languages[r.doc_id] == r.lang_pred for r in held]) > 0.95
    for job, label, least in ((jobs.score_quality, "quality", 0.9), (jobs.score_toxicity, "toxic", 0.9)):
        held = [r for r in job(spark, medium_dir).collect() if r.held_out and r.doc_id in labels]
        assert np.mean([labels[r.doc_id][label] == r.predicted for r in held]) > least


def test_classifiers_take_odd_rows(spark, odd):
    labels = spark.createDataFrame([(1, 1, 1), (6, 0, 0), (None, 1, 1), (2, None, None)], "doc_id long, quality int, toxic int")
    model, grammar = fit_quality(odd, labels), toxicity.fit_grammar(odd, labels)
    learned = fit_languages(odd.where("doc_id IN (1, 5)"))
    for docs, count in ((odd, len(ODD)), (odd.limit(0), 0)):
        rows = docs.select("doc_id", "text", quality(model, F.col("text")).alias("q"), toxicity.toxicity(grammar, F.col("text")).alias("t"),
                           language(learned, F.col("text")).alias("l")).collect()
        assert len(rows) == count and all(0 <= r.q <= 1 and 0 <= r.t <= 1 and 0 <= r.l.score <= 1 for r in rows)
        assert all(r.l.lang == "und" for r in rows if not re.search(r"\w", r.text or ""))
    assert fit_languages(odd.limit(0)) is None


def test_word_marginals_equal_enumeration(monkeypatch):
    """Texts cut into chunks of three words give what summing over every labelling gives."""
    monkeypatch.setattr("tripflow.llm.language.CHUNK", 3)
    rng, sizes = np.random.default_rng(8), np.array([1, 7, 3, 4])
    likelihood, switch = rng.random((15, 3)) + 0.05, rng.random((3, 3)) + 0.1
    expected, begin = np.zeros((15, 3)), 0
    for size in sizes:
        for path in product(range(3), repeat=int(size)):
            weight = switch[:, path[0]].sum() * np.prod([likelihood[begin + t, kind] for t, kind in enumerate(path)])
            weight *= np.prod([switch[a, b] for a, b in zip(path, path[1:])])
            expected[range(begin, begin + size), path] += weight
        begin += size
    expected /= expected.sum(1, keepdims=True)
    assert np.allclose(word_marginals(likelihood.astype(np.float32), sizes, switch.astype(np.float32)), expected, atol=1e-4)


def test_words_of_mixed_texts_are_labelled(spark):
    """Made-up vocabularies: every word gets its own language, in order."""
    rows = [(i, " ".join(f"{'zor' if i % 2 else 'mip'}{c}" for c in "abcdefgh"), "x" if i % 2 else "y") for i in range(40)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = spark.createDataFrame([(1, "Zora zorb zorc zord, mipa mipb mipc mipd!"), (2, None), (3, "² 12")], "id int, text string")
    found = {r.id: [(w.word, w.lang) for w in r.words] for r in texts.select("id", word_languages(model, F.col("text")).alias("words")).collect()}
    assert found == {1: [(w, "x") for w in "zora zorb zorc zord".split()] + [(w, "y") for w in "mipa mipb mipc mipd".split()], 2: [], 3: []}


def test_every_hostile_clause_counts():
    grammar = toxicity.Grammar({"fool"})
    scores = [grammar.score("You fool. " * n) for n in range(1, 7)]
    assert scores == sorted(set(scores))


def test_numerals_are_no_words():
    assert words_of("² ½ 12 Ⅷ x² É") == ["x²", "é"] and words_of(None) == []
