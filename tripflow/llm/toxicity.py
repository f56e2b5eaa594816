"""Toxicity scoring by a weighted finite-state grammar over clauses.

Five small transducers read a clause word by word, each reading what the one
before it writes.  A threat needs its verb next to whom it threatens.  Negation
and reported speech govern what follows them, negation only up to a word such as
"but".  The last two note whom the clause speaks of and the worst thing it says.
Composed, they form one machine whose final state says what the clause does:
insult someone, threaten someone, or merely deny or quote such words.  These
outputs carry weights, and a document's score adds up its matched clauses.

Insults (whole words and word beginnings) and the output weights are learned
from labelled documents of any language; the other word classes are short lists
for English, German, French and Spanish.
"""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.labelled import labelled_texts

CLAUSE = re.compile(r"[.,;:!?\n]+")
WORD = re.compile(r"[^\W_]+")
BEGINNINGS = (4, 5, 6)
# Odd factors that turn one hash function into several.
MIXERS = [np.uint64(2 * k * 0x9E3779B97F4A7C1 + 1) for k in range(4)]

# Closed word classes.
WORD_CLASSES = {
    "threat": """kill hurt destroy burn beat stab shoot hang crush punch
        töten umbringen schlagen verprügeln erschießen erstechen
        tuer frapper détruire étrangler
        matar golpear destruir quemar""",
    "target": """you your yours they them their he him his she her u ur
        du ihr sie tu toi vous lui elle tú ti usted ustedes ellos ella""",
    # Pronouns that may stand before the verb whose object they are.
    "object": "dich dir euch ihn te os",
    "negation": """not never no none nobody isn aren wasn don doesn didn without
        nicht kein keine keinen nie niemals ohne pas jamais aucun aucune sans nunca jamás ningún ninguna sin""",
    "exception": "but except sondern außer sauf sino salvo excepto",
    "report": """said says say told tells called calls wrote writes quoted quotes claimed claims reported
        sagt sagte nannte schrieb behauptete dit disait écrit prétend dijo dice llamó escribió afirmó""",
    "filler": "all both each every of",
}
CLOSED = {word: kind for kind, words in WORD_CLASSES.items() for word in words.split()}

OUTPUTS = ("insult", "aimed insult", "threat", "denied", "reported")
# Weights before anything is learned: log-odds of a document with one such clause.
PRIOR = np.array([3.0, 4.0, 4.0, 1.0, 1.0])
PRIOR_BIAS = -2.0


# A transducer maps (state, symbol) to the next state and the symbol it writes.
# Symbols without an entry are copied and leave the state as it is, or do what
# the state's entry for ANY says.  The first entry's state is the start.
ANY = "any"
THREATENING = {
    ("idle", "threat"): ("verb read", "other"),
    ("idle", "object"): ("object read", "target"),
    ("object read", "threat"): ("idle", "menace"),
    ("verb read", "threat"): ("verb read", "other"),
    ("verb read", "filler"): ("verb read", "filler"),
    ("verb read", "target"): ("idle", "menace"),
    ("verb read", "object"): ("idle", "menace"),
    ("verb read", ANY): ("idle", None),
}
NEGATING = {
    ("affirming", "negation"): ("denying", "other"),
    ("denying", "exception"): ("affirming", "other"),
    ("denying", "insult"): ("denying", "denied"),
    ("denying", "menace"): ("denying", "denied"),
}
REPORTING = {
    ("speaking", "report"): ("quoting", "other"),
    ("quoting", "insult"): ("quoting", "reported"),
    ("quoting", "menace"): ("quoting", "reported"),
}
AIMING = {("at nobody", "target"): ("at someone", "target")}
# From the mildest to the worst that a clause can say.
SAID = ("nothing", "reported", "denied", "insult", "menace")
SAYING = {(worst, now): (max(worst, now, key=SAID.index), now) for worst in SAID for now in SAID[1:]}
GRAMMAR = (THREATENING, NEGATING, REPORTING, AIMING, SAYING)


def compose(*machines: dict) -> tuple[tuple, dict]:
    """The start and the transitions of one machine that does what ``machines`` do one after another."""
    start = tuple(next(iter(machine))[0] for machine in machines)
    moves, waiting = {}, [start]
    for states in waiting:
        for read in ("insult", "other", *WORD_CLASSES):
            symbol, following = read, []
            for machine, state in zip(machines, states):
                state, written = machine.get((state, symbol)) or machine.get((state, ANY)) or (state, None)
                symbol = written or symbol
                following.append(state)
            moves[states, read] = tuple(following)
            if moves[states, read] not in waiting:
                waiting.append(moves[states, read])
    return start, moves


START, MOVES = compose(*GRAMMAR)


def output_of(states: tuple) -> str | None:
    """What a clause that ends in ``states`` does; None if nothing hostile."""
    aim, worst = states[-2:]
    if worst == "insult" and aim == "at someone":
        return "aimed insult"
    return {"menace": "threat", "nothing": None}.get(worst, worst)


def patterns_of(word: str) -> list[str]:
    """The word itself and its beginnings, written ``abcd*``."""
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) > n)]


class Grammar:
    """The composed machine with learned insult patterns and output weights."""

    def __init__(self, insults: set[str], weights=PRIOR, bias: float = PRIOR_BIAS):
        self.insults, self.weights, self.bias = frozenset(insults), np.asarray(weights, float), float(bias)
        whole = sorted(p for p in insults if not p.endswith("*"))
        begun = sorted(p[:-1] for p in insults if p.endswith("*"))
        insult = "|".join([*(rf"{re.escape(w)}\b" for w in whole), *(rf"{re.escape(b)}\w*" for b in begun)]) or r"(?!)"
        closed = "|".join(sorted(word for word, kind in CLOSED.items() if kind == "threat"))
        # A clause matters only if it holds an insult or a threat, which one search tells.
        self.hostile = re.compile(rf"\b(?:{insult}|(?:{closed})\b)")

    def symbol(self, word: str) -> str:
        if any(p in self.insults for p in patterns_of(word)):
            return "insult"
        return CLOSED.get(word, "other")

    def clauses(self, text: str | None) -> list[tuple[str, str]]:
        """(output, clause) of every matched clause of the whole text."""
        text, matched, done = (text or "").lower(), [], 0
        for hit in self.hostile.finditer(text):
            if hit.start() < done:
                continue
            begin = max(text.rfind(sign, done, hit.start()) for sign in ".,;:!?\n") + 1 or done
            stop = CLAUSE.search(text, hit.end())
            done = stop.end() if stop else len(text)
            clause, state = text[begin : stop.start() if stop else done], START
            for word in WORD.findall(clause):
                state = MOVES[state, self.symbol(word)]
            if output := output_of(state):
                matched.append((output, clause.strip()))
        return matched

    def counts(self, text: str | None) -> np.ndarray:
        """How often each output matched, on a scale on which every further clause adds, but less."""
        found = Counter(output for output, _ in self.clauses(text))
        return np.log2([1 + found[output] for output in OUTPUTS])

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic."""
        return 1 / (1 + math.exp(-float(self.counts(text) @ self.weights + self.bias)))


def independent_texts(texts: DataFrame) -> DataFrame:
    """``texts`` without copies and near-copies, whose words are no evidence of their own.

    Texts that share the smallest of their three-word shingles' hashes, under any
    of several hash functions, count as copies.
    """
    names = [f"smallest{k}" for k in range(len(MIXERS))]

    def hashed(batches):
        for batch in batches:
            smallest = []
            for text in batch.column(0).to_pylist():
                words = (text or "").lower().split()
                shingles = zip(words, words[1:], words[2:]) if len(words) > 2 else [words]
                hashes = np.array([xxhash.xxh64_intdigest(" ".join(s)) for s in shingles], np.uint64)
                smallest.append([int((hashes * m).min()) >> 1 for m in MIXERS])
            columns = [pa.array([row[k] for row in smallest], pa.int64()) for k in range(len(MIXERS))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], ["text", "label", *names])

    longs = ", ".join(f"{name} long" for name in names)
    found = texts.select("text", F.col("label").cast("int")).mapInArrow(hashed, f"text string, label int, {longs}")
    for name in names:
        # Of copies the one with the smallest hash stays, however the rows are dealt out.
        first = F.min(F.struct(F.xxhash64("text").alias("place"), "text", "label", *[n for n in names if n != name]))
        found = found.groupBy(name).agg(first.alias("first")).select(name, "first.*").drop("place")
    return found.select("text", "label")


def learn_insults(texts: DataFrame) -> set[str]:
    """Patterns that toxic documents hold far more often than chance allows.

    ``texts`` has ``text`` and ``label``.  Each task counts documents per
    pattern; a pattern is kept if its log-likelihood ratio exceeds what the
    best of all tried patterns would reach by luck.
    """

    def count(batches):
        toxic, clean, totals = Counter(), Counter(), [0, 0]
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = set(WORD.findall((text or "").lower()))
                (toxic if label else clean).update({p for w in words for p in patterns_of(w)})
                totals[bool(label)] += 1
        both = [(p, n, clean[p]) for p, n in toxic.items()] + [(p, 0, n) for p, n in clean.items() if p not in toxic and n > 1]
        both.append(("", totals[1], totals[0]))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*both)], ["pattern", "toxic", "clean"])

    counted = independent_texts(texts).mapInArrow(count, "pattern string, toxic long, clean long")
    sums = counted.groupBy("pattern").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    rows = sums.where((F.col("toxic") >= 4) & (F.col("toxic") > F.col("clean")) | (F.col("pattern") == "")).collect()
    total = next((row for row in rows if row.pattern == ""), None)
    if total is None or not total.toxic or not total.clean:
        return set()
    base, luck = total.toxic / (total.toxic + total.clean), math.log(1e5)
    kept = set()
    for row in rows:
        share = row.toxic / (row.toxic + row.clean)
        if row.pattern and share > max(base, 0.9):
            gain = row.toxic * math.log(share / base)
            gain += row.clean * math.log((1 - share) / (1 - base)) if row.clean else 0
            if gain > luck:
                kept.add(row.pattern)
    # A beginning that is kept covers all longer patterns.
    return {p for p in kept if not any(q in kept and q != p for q in patterns_of(p.rstrip("*"))[1:])}


def fit_weights(counts: np.ndarray, labels: np.ndarray, share: float, steps: int = 60) -> tuple[np.ndarray, float]:
    """Logistic weights pulled towards the prior ones, by Newton's method.

    ``share`` is the share of toxic documents the scores should assume.
    """
    rows = np.column_stack([counts, np.ones(len(counts))])
    prior, pull = np.append(PRIOR, PRIOR_BIAS), np.append(np.full(len(PRIOR), 1.0), 0.1)
    positive = max(labels.mean(), 1e-6)
    importance = np.where(labels == 1, share / positive, (1 - share) / max(1 - positive, 1e-6))
    weights = prior.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        gradient = rows.T @ (importance * (p - labels)) + pull * (weights - prior)
        curvature = (rows * (importance * p * (1 - p))[:, None]).T @ rows + np.diag(pull)
        step = np.linalg.solve(curvature, gradient)
        # Short steps, as full ones overshoot where the classes hardly overlap.
        weights -= step * min(1, 0.5 / max(np.abs(step).max(), 1e-12))
    return np.maximum(weights[:-1], 0.1), float(weights[-1])


def fit_grammar(docs: DataFrame, labels: DataFrame, label: str = "toxic", toxic: int = 6_000, clean: int = 24_000) -> Grammar:
    """Learn a grammar from about ``toxic`` toxic and ``clean`` clean documents.

    ``labels`` has ``doc_id`` and the 0/1 column ``label``.  Without documents of
    both classes the grammar has no insult patterns and prior weights.
    """
    texts = labelled_texts(docs, labels, label, {1: toxic, 0: clean})
    grammar = Grammar(learn_insults(texts))
    insults = grammar.insults

    def count(batches):
        own = Grammar(insults)
        for batch in batches:
            found = [own.counts(text).tolist() for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch.column(1)], ["counts", "label"])

    rows = texts.select("text", F.col("label").cast("int")).mapInArrow(count, "counts array<double>, label int").groupBy(
        "counts", "label"
    ).count().collect()
    if len({row.label for row in rows}) < 2:
        return grammar
    rows.sort()
    shares = {row[label]: row["count"] for row in labels.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    counts = np.repeat(np.array([row.counts for row in rows]), [row["count"] for row in rows], axis=0)
    truth = np.repeat(np.array([row.label for row in rows]), [row["count"] for row in rows])
    weights, bias = fit_weights(counts, truth, shares.get(1, 0) / sum(shares.values()))
    return Grammar(insults, weights, bias)


def toxicity(grammar: Grammar, text: Column) -> Column:
    """The score of each whole text; null and empty texts get the score of no matched clause."""
    insults, weights, bias = grammar.insults, grammar.weights, grammar.bias
    built: list[Grammar] = []

    def score(texts: pa.Array) -> pa.Array:
        if not built:
            built.append(Grammar(insults, weights, bias))
        return pa.array([built[0].score(text.as_py()) for text in texts], pa.float64())

    return F.arrow_udf(score, "double").asNondeterministic()(text)
