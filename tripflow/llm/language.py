"""Language of every word and text, by a linear-chain conditional random field.

A word's features are the word itself, its beginnings and endings, and its
letter trigrams; learned transitions say how readily a text switches language.
Forward-backward gives each word's language given the whole text, so mixed
texts are labelled span by span, and a document gets the language of most of
its words.

Training needs only documents' main languages: spans of different documents are
spliced into sequences that switch language at known places.
"""

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.labelled import chosen_labels

WORD = re.compile(r"[^\W\d_]+")
BUCKETS = 1 << 17
SPAN = 32  # words in a training span
CHUNK = 256  # words computed in step with those of other chunks
UNKNOWN = "und"


def words_of(text: str | None) -> list[str]:
    """The text's words in lower case; numerals such as ``²`` or ``Ⅷ`` are none."""
    return [word for word in WORD.findall((text or "").lower()) if word.isalpha() or any(map(str.isalpha, word))]


def word_features(word: str) -> list[int]:
    """Hashed features of one lower-cased word."""
    data, crc = f"^{word}$".encode(), zlib.crc32
    parts = [data, data[:2], data[:3], data[:4], data[-2:], data[-3:], data[-4:]]
    hashed = [crc(part, kind) % BUCKETS for kind, part in enumerate(parts)]
    return hashed + [crc(data[i : i + 3], 9) % BUCKETS for i in range(len(data) - 2)]


class LanguageModel:
    """Emission weights per feature and language, and switching weights."""

    def __init__(self, languages: list[str], weights: np.ndarray, transitions: np.ndarray, remembered: int = 400_000):
        self.languages, self.weights, self.transitions = languages, weights, transitions
        self.known: dict[str, int] = {}
        self.rows = np.zeros((remembered, len(languages)), np.float32)

    def emissions(self, words: list[str]) -> np.ndarray:
        """Each word's likelihood per language, relative to its likeliest one."""
        known, new = self.known, set(words)
        new -= known.keys()
        if len(known) + len(new) > len(self.rows):
            known.clear()
            new = set(words)
            if len(new) > len(self.rows):
                self.rows = np.zeros((2 * len(new), len(self.languages)), np.float32)
        if new:
            found = [word_features(word) for word in new]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.fromiter((f for features in found for f in features), np.int64, int(sizes.sum()))
            sums = np.add.reduceat(self.weights[flat], np.concatenate([[0], np.cumsum(sizes)[:-1]]))
            sums = sums / np.sqrt(sizes)[:, None]
            at = len(known)
            self.rows[at : at + len(new)] = np.exp(np.maximum(sums - sums.max(1, keepdims=True), -20))
            known.update(zip(new, range(at, at + len(new))))
        return self.rows[np.fromiter(map(known.__getitem__, words), np.int64, len(words))]

    def shares(self, texts: list[list[str]]) -> np.ndarray:
        """For each text the expected share of its words in each language."""
        sizes = np.array([len(words) for words in texts])
        result = np.zeros((len(texts), len(self.languages)))
        some = np.flatnonzero(sizes)
        if len(some):
            sums = np.add.reduceat(self.marginals(texts), (np.cumsum(sizes) - sizes)[some])
            result[some] = sums / sums.sum(1, keepdims=True)
        return result

    def marginals(self, texts: list[list[str]]) -> np.ndarray:
        """For each word of ``texts``, one after another, its probability of each language given its whole text."""
        sizes = np.array([len(words) for words in texts if words], np.int64)
        if not len(sizes):
            return np.zeros((0, len(self.languages)))
        likelihood = self.emissions([word for words in texts for word in words])
        return word_marginals(likelihood, sizes, np.exp(self.transitions).astype(np.float32))


def _scaled(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=tuple(range(1, rows.ndim)), keepdims=True)


def word_marginals(likelihood: np.ndarray, sizes: np.ndarray, switch: np.ndarray) -> np.ndarray:
    """Each word's probability of each language, by forward-backward over all texts at once.

    Texts are cut into chunks.  Each chunk's effect is first reduced to one small
    matrix; chaining those gives the exact messages at every chunk's ends, and
    then all chunks run side by side.
    """
    k = likelihood.shape[1]
    chunks = -(-sizes // CHUNK)
    text = np.repeat(np.arange(len(sizes)), chunks)
    first = np.cumsum(chunks) - chunks
    place = np.arange(len(text)) - first[text]
    begin = (np.cumsum(sizes) - sizes)[text] + place * CHUNK
    length = np.minimum(CHUNK, sizes[text] - place * CHUNK)
    order = np.argsort(-length, kind="stable")
    begin, length = begin[order], length[order]
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    active = [int(np.searchsorted(-length, -t)) for t in range(int(length.max()))]

    effect = np.broadcast_to(np.eye(k, dtype=np.float32), (len(order), k, k)).copy()
    if chunks.max() > 1:
        for t, n in enumerate(active):
            effect[:n] = _scaled((effect[:n] @ switch) * likelihood[begin[:n] + t][:, None, :])
    before = np.full((len(order), k), 1 / k, np.float32)
    after = np.full((len(order), k), 1 / k, np.float32)
    for step in range(1, int(chunks.max())):
        long = np.flatnonzero(chunks > step)
        here, previous = rank[first[long] + step], rank[first[long] + step - 1]
        before[here] = _scaled(np.einsum("ni,nij->nj", before[previous], effect[previous]))
        last = first[long] + chunks[long] - 1
        here, following = rank[last - step], rank[last - step + 1]
        after[here] = _scaled(np.einsum("nij,nj->ni", effect[following], after[following]))

    forward = np.zeros((len(active), len(order), k), np.float32)
    message = before
    for t, n in enumerate(active):
        message[:n] = _scaled((message[:n] @ switch) * likelihood[begin[:n] + t])
        forward[t, :n] = message[:n]
    result = np.zeros((len(likelihood), k))
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        result[begin[:n] + t] = _scaled(forward[t, :n] * after[:n])
        after[:n] = _scaled((after[:n] * likelihood[begin[:n] + t]) @ switch.T)
    return result


def fit_crf(spans: list[tuple[int, list[str]]], languages: list[str], steps: int = 500, batch: int = 48, seed: int = 5) -> LanguageModel:
    """Maximise the likelihood of spliced spans' word languages, by AdaGrad."""
    k, random = len(languages), np.random.default_rng(seed)
    by_language = [[[word_features(w) for w in words] for kind, words in spans if kind == i] for i in range(k)]
    weights, transitions = np.zeros((BUCKETS, k)), np.eye(k) * 2.0
    seen, seen_transitions = np.full((BUCKETS, k), 1e-2), np.full((k, k), 1.0)
    for _ in range(steps):
        truth, flat, sizes = np.zeros((batch, 2 * SPAN), np.int64), [], []
        for row in range(batch):
            words = []
            while len(words) < 2 * SPAN:
                kind = int(random.integers(k))
                options = by_language[kind]
                span = options[random.integers(len(options))]
                truth[row, len(words) : len(words) + len(span)] = kind
                words += span
            for features in words[: 2 * SPAN]:
                flat += features
                sizes.append(len(features))
        flat, sizes = np.array(flat), np.array(sizes)
        root = np.sqrt(sizes)[:, None]
        scores = np.add.reduceat(weights[flat], np.cumsum(sizes) - sizes) / root
        likelihood = np.exp(scores - scores.max(1, keepdims=True)).reshape(batch, -1, k)
        switch = np.exp(transitions)
        length = likelihood.shape[1]
        forward, message = [], np.full((batch, k), 1 / k)
        for t in range(length):
            forward.append(message)
            message = _scaled((message @ switch) * likelihood[:, t])
        after, expected, marginals = np.ones((batch, k)), np.zeros((k, k)), np.zeros((batch, length, k))
        for t in range(length - 1, -1, -1):
            back = after * likelihood[:, t]
            pair = _scaled(forward[t][:, :, None] * switch * back[:, None, :])
            marginals[:, t] = pair.sum(1)
            if t:
                expected += pair.sum(0)
            after = _scaled(back @ switch.T)
        wrong = (np.eye(k)[truth] - marginals).reshape(-1, k) / root
        gradient = np.zeros((BUCKETS, k))
        np.add.at(gradient, flat, np.repeat(wrong, sizes, axis=0))
        seen += gradient**2
        weights += 0.3 * gradient / np.sqrt(seen)
        counted = np.zeros((k, k))
        np.add.at(counted, (truth[:, :-1], truth[:, 1:]), 1)
        step = (counted - expected) / batch
        seen_transitions += step**2
        transitions += 0.1 * step / np.sqrt(seen_transitions)
    return LanguageModel(languages, weights.astype(np.float32), transitions)


def fit_languages(docs: DataFrame, per_language: int = 500, spans_per_document: int = 4) -> LanguageModel | None:
    """Learn from ``text`` and ``lang`` of about ``per_language`` documents of each language.

    Of each, a few spans spread over the whole text are used, so the sample is
    bounded however long texts are.  Rows with a null language or text teach
    nothing; without any language there is no model.
    """
    known = docs.where(F.col("lang").isNotNull())
    chosen = F.broadcast(chosen_labels(known.select("doc_id", "lang"), "lang", per_language))
    texts = known.select("doc_id", "text").join(chosen, "doc_id").select("text", "label")

    def spans(batches):
        for batch in batches:
            kinds, words = [], []
            for text, kind in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = words_of(text)
                for part in range(min(spans_per_document, -(-len(found) // SPAN))):
                    at = max(0, len(found) - SPAN) * part // max(1, spans_per_document - 1)
                    kinds.append(kind)
                    words.append(found[at : at + SPAN])
            yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array(words, pa.list_(pa.string()))], ["lang", "words"])

    rows = texts.mapInArrow(spans, "lang string, words array<string>").collect()
    languages = sorted({row.lang for row in rows})
    if not languages:
        return None
    return fit_crf([(languages.index(row.lang), row.words) for row in sorted(rows)], languages)


def language(model: LanguageModel | None, text: Column) -> Column:
    """A struct of ``lang`` and ``score``, the share of words in that language.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    everything when there is no model.
    """
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])
    shared = _broadcast(model)
    built: list[LanguageModel] = []

    def predict(texts: pa.Array) -> pa.Array:
        if shared and not built:
            built.append(LanguageModel(*shared.value))
        result, waiting, held = [], [], 0

        def flush():
            shares = built[0].shares(waiting) if built else np.zeros((len(waiting), 1))
            for row in shares:
                best = int(row.argmax())
                result.append({"lang": built[0].languages[best], "score": float(min(1, row[best]))} if row.any()
                              else {"lang": UNKNOWN, "score": 0.0})

        for text in texts:
            waiting.append(words_of(text.as_py()))
            held += len(waiting[-1])
            if held > 300_000:
                flush()
                waiting, held = [], 0
        flush()
        return pa.array(result, kind)

    return F.arrow_udf(predict, "lang string, score double").asNondeterministic()(text)


def word_languages(model: LanguageModel | None, text: Column) -> Column:
    """The text's words in order, as structs of ``word`` (lower case), ``lang`` and ``score``, its probability.

    Null texts and texts without a letter have no words; without a model every word is ``und`` with score 0.
    """
    kind = pa.list_(pa.struct([("word", pa.string()), ("lang", pa.string()), ("score", pa.float64())]))
    shared = _broadcast(model)
    built: list[LanguageModel] = []

    def label(texts: pa.Array) -> pa.Array:
        if shared and not built:
            built.append(LanguageModel(*shared.value))
        result = []
        for text in texts:
            words = words_of(text.as_py())
            if built:
                shares = built[0].marginals([words])
                found = [(built[0].languages[i], float(row[i])) for row, i in zip(shares, shares.argmax(1))]
            else:
                found = [(UNKNOWN, 0.0)] * len(words)
            result.append([{"word": word, "lang": lang, "score": score} for word, (lang, score) in zip(words, found)])
        return pa.array(result, kind)

    return F.arrow_udf(label, "array<struct<word: string, lang: string, score: double>>").asNondeterministic()(text)


def _broadcast(model: LanguageModel | None):
    """What it takes to rebuild the model in a task."""
    from pyspark.sql import SparkSession

    return model and SparkSession.active().sparkContext.broadcast((model.languages, model.weights, model.transitions))
