"""Toxicity scores learned by weak supervision.

Many weak voters, each a short lexicon entry or a pattern, say whether they fire
on a text. A generative label model estimates how often each voter fires on toxic
and on clean texts and how voters overlap, and turns a text's votes into the
probability that it is toxic. Known labels only help to estimate the voters; they are
no votes. A linear classifier trained on the posterior labels, mostly of texts that nobody
labelled, then scores every text, including those on which no voter fires.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.common import alnum_words, slices, utf8

# Common English insults: the lexicon that needs no labels.
INSULTS = ["clown", "disgusting", "dumb", "fool", "garbage", "idiot", "imbecile", "jerk",
           "loser", "moron", "pathetic", "scum", "stupid", "trash", "vermin", "worthless"]
# Patterns of hostile writing, matched on the original bytes.
PATTERNS = [rb"(?i)\byou(?:'re| are) (?:an? |so |such )", rb"(?i)\b(?:shut up|go away|get lost)\b",
            rb"(?i)\bhate (?:you|them|him|her)\b", rb"!{3,}", rb"\b[A-Z]{4,}(?: [A-Z]{3,}){2,}"]
STEMS = (4, 5)  # word beginnings of so many bytes stand for inflected forms


@dataclass
class ToxicityModel:
    """Weights of words and word beginnings (keys end in ``*``), and the bias."""

    weights: dict[bytes, float]
    bias: float

    def score(self, text: bytes | None) -> float:
        found = terms(alnum_words(text)) & self.weights.keys()
        total = self.bias + sum(self.weights[t] for t in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def terms(words: list[bytes]) -> set[bytes]:
    """Distinct words and their beginnings."""
    whole = set(words)
    out = set(whole)
    for n in STEMS:
        out.update({w[:n] + b"*" for w in whole if len(w) > n})
    return out


def label_model(votes: np.ndarray, start: np.ndarray, known: np.ndarray | None = None,
                rounds: int = 25) -> np.ndarray:
    """Posterior probability of the positive class for each row of 0/1 ``votes``.

    Expectation maximisation over a two-class model: each class has its own firing
    rate per voter (their accuracies), and one covariance holds what voters share
    beyond the class, so that overlapping voters do not count twice. ``start`` is
    a first guess per row. Rates and covariance are estimated with the guesses of
    ``known`` rows held fixed; the posterior of these rows too comes from their votes alone.
    """
    votes, post = votes.astype(float), np.clip(start.astype(float), 0.02, 0.98)
    known = np.zeros(len(votes), bool) if known is None else known
    for _ in range(rounds):
        belief = np.where(known, start, post)
        share = np.clip(belief.mean(), 1e-3, 1 - 1e-3)
        rates = [(w @ votes + 0.5 * votes.mean(0)) / (w.sum() + 0.5) for w in (1 - belief, belief)]
        rest = votes - np.outer(1 - belief, rates[0]) - np.outer(belief, rates[1])
        spread = rest.T @ rest / len(votes) + 0.01 * np.eye(votes.shape[1])
        pull = np.linalg.solve(spread, rates[1] - rates[0])
        odds = (votes - (rates[0] + rates[1]) / 2) @ pull + np.log(share / (1 - share))
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        done, post = np.abs(new - post).max() < 1e-4, new
        if done:
            break
    return post


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0,
             steps: int = 20) -> tuple[np.ndarray, float]:
    """Weights and bias of a ridge logistic regression on soft labels (Newton steps)."""
    x = np.column_stack([x, np.ones(len(x), x.dtype)]).astype(float)
    w = np.zeros(x.shape[1])
    keep = np.full(len(w), ridge)
    keep[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(keep),
                               x.T @ (p - y) + keep * w)
        w -= step
        if np.abs(step).max() < 1e-5:
            break
    return w[:-1], float(w[-1])


def clarity(toxic, clean, n_toxic: float, n: int):
    """How far a term's share differs between the classes, in standard errors."""
    n1, n0 = max(n_toxic, 1), max(n - n_toxic, 1)
    share = (toxic + clean + 1) / (n + 2)
    return (toxic / n1 - clean / n0) / np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0))


def telling(texts: list[bytes | None], toxic: np.ndarray, most: int,
            least: int = 3, errors: float = 4.0) -> list[bytes]:
    """The terms that go most clearly with toxic texts, clearest first.

    Clean texts are counted only for terms found in ``least`` toxic ones, so memory
    follows the toxic texts' vocabulary.
    """
    counts: Counter[bytes] = Counter()
    for text in (t for t, y in zip(texts, toxic, strict=True) if y):
        counts.update(terms(alnum_words(text)))
    counts = Counter({t: c for t, c in counts.items() if c >= least})
    clean: Counter[bytes] = Counter()
    for text in (t for t, y in zip(texts, toxic, strict=True) if not y):
        clean.update(terms(alnum_words(text)) & counts.keys())
    gains = {t: clarity(c, clean[t], toxic.sum(), len(toxic)) for t, c in counts.items()}
    return sorted((t for t in gains if gains[t] > errors), key=lambda t: (-gains[t], t))[:most]


def weak_labels(texts: list[bytes | None], labels: list[int | None], voters: int = 150,
                features: int = 400) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Posterior label of each text, and which terms it holds, for the terms returned last.

    Voters are the insult lexicon, the patterns, and the ``voters`` terms that go most
    clearly with the known labels. ``labels`` are null for most texts. Without both kinds of
    label the lexicon alone gives the first guess.
    """
    known = np.array([y is not None for y in labels])
    gold = np.array([y or 0 for y in labels], float)
    lexicon = [w.encode() for w in INSULTS]
    told = [t for t, k in zip(texts, known, strict=True) if k]
    pool = telling(told, gold[known], 4 * max(voters, features))
    at = {t: i for i, t in enumerate(dict.fromkeys(lexicon + pool))}
    fires = np.zeros((len(texts), len(at)), np.float32)
    for i, text in enumerate(texts):
        fires[i, [at[t] for t in terms(alnum_words(text)) & at.keys()]] = 1
    shapes = np.array([[bool(re.search(p, t or b"")) for p in PATTERNS] for t in texts])
    votes = np.column_stack([fires[:, :len(lexicon) + voters], shapes])
    if 0 < gold.sum() < known.sum():
        return label_model(votes, np.where(known, gold, gold[known].mean()), known), fires, list(at)
    return label_model(votes, fires[:, :len(lexicon)].max(1)), fires, list(at)


def fit(texts: list[bytes | None], labels: list[int | None], voters: int = 150,
        features: int = 400) -> ToxicityModel:
    """Train on the posterior labels of all ``texts``, whether their own label is known or null.

    The classifier uses the lexicon and the ``features`` terms that tell the posterior labels
    apart best. Without any text it has the lexicon alone.
    """
    lexicon = [w.encode() for w in INSULTS]
    if not len(texts):
        return ToxicityModel(dict.fromkeys(lexicon, 3.0), -3.0)
    posterior, fires, names = weak_labels(texts, labels, voters, features)
    gains = clarity(posterior @ fires, (1 - posterior) @ fires, posterior.sum(), len(texts))
    gains[:len(lexicon)] = np.inf
    chosen = np.argsort(-gains, kind="stable")[:len(lexicon) + features]
    weights, bias = logistic(fires[:, chosen], posterior)
    return ToxicityModel({names[i]: float(w) for i, w in zip(chosen, weights, strict=True) if w},
                         bias)


def fit_on_tables(docs: DataFrame, labels: DataFrame, most: int = 12_000) -> ToxicityModel:
    """Fit on about ``most`` labelled documents and as many others, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic``; null labels are left out.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    parts = [max(1, -(-df.count() // most)) for df in (known, docs)]
    chosen = [F.expr(f"pmod(xxhash64(doc_id), {n}) = 0") for n in parts]
    sample = docs.select("doc_id", "text").where(chosen[0] | chosen[1]).join(known, "doc_id", "left").where(
        F.when(F.col("toxic").isNull(), chosen[1]).otherwise(chosen[0])).toArrow()
    return fit(utf8(sample.column("text")), sample.column("toxic").to_pylist())


def score(self, text: bytes | None) -> float:
        found = terms(alnum_words(text)) & self.weights.keys()
        total = self.bias + sum(self.weights[t] for t in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def terms(words: list[bytes]) -> set[bytes]:
    """Distinct words and their beginnings."""
    whole = set(words)
    out = set(whole)
    for n in STEMS:
        out.update({w[:n] + b"*" for w in whole if len(w) > n})
    return out


def label_model(votes: np.ndarray, start: np.ndarray, known: np.ndarray | None = None,
                rounds: int = 25) -> np.ndarray:
    """Posterior probability of the positive class for each row of 0/1 ``votes``.

    Expectation maximisation over a two-class model: each class has its own firing
    rate per voter (their accuracies), and one covariance holds what voters share
    beyond the class, so that overlapping voters do not count twice. ``start`` is
    a first guess per row. Rates and covariance are estimated with the guesses of
    ``known`` rows held fixed; the posterior of these rows too comes from their votes alone.
    """
    votes, post = votes.astype(float), np.clip(start.astype(float), 0.02, 0.98)
    known = np.zeros(len(votes), bool) if known is None else known
    for _ in range(rounds):
        belief = np.where(known, start, post)
        share = np.clip(belief.mean(), 1e-3, 1 - 1e-3)
        rates = [(w @ votes + 0.5 * votes.mean(0)) / (w.sum() + 0.5) for w in (1 - belief, belief)]
        rest = votes - np.outer(1 - belief, rates[0]) - np.outer(belief, rates[1])
        spread = rest.T @ rest / len(votes) + 0.01 * np.eye(votes.shape[1])
        pull = np.linalg.solve(spread, rates[1] - rates[0])
        odds = (votes - (rates[0] + rates[1]) / 2) @ pull + np.log(share / (1 - share))
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        done, post = np.abs(new - post).max() < 1e-4, new
        if done:
            break
    return post


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0,
             steps: int = 20) -> tuple[np.ndarray, float]:
    """Weights and bias of a ridge logistic regression on soft labels (Newton steps)."""
    x = np.column_stack([x, np.ones(len(x), x.dtype)]).astype(float)
    w = np.zeros(x.shape[1])
    keep = np.full(len(w), ridge)
    keep[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(keep),
                               x.T @ (p - y) + keep * w)
        w -= step
        if np.abs(step).max() < 1e-5:
            break
    return w[:-1], float(w[-1])


def clarity(toxic, clean, n_toxic: float, n: int):
    """How far a term's share differs between the classes, in standard errors."""
    n1, n0 = max(n_toxic, 1), max(n - n_toxic, 1)
    share = (toxic + clean + 1) / (n + 2)
    return (toxic / n1 - clean / n0) / np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0))


def telling(texts: list[bytes | None], toxic: np.ndarray, most: int,
            least: int = 3, errors: float = 4.0) -> list[bytes]:
    """The terms that go most clearly with toxic texts, clearest first.

    Clean texts are counted only for terms found in ``least`` toxic ones, so memory
    follows the toxic texts' vocabulary.
    """
    counts: Counter[bytes] = Counter()
    for text in (t for t, y in zip(texts, toxic, strict=True) if y):
        counts.update(terms(alnum_words(text)))
    counts = Counter({t: c for t, c in counts.items() if c >= least})
    clean: Counter[bytes] = Counter()
    for text in (t for t, y in zip(texts, toxic, strict=True) if not y):
        clean.update(terms(alnum_words(text)) & counts.keys())
    gains = {t: clarity(c, clean[t], toxic.sum(), len(toxic)) for t, c in counts.items()}
    return sorted((t for t in gains if gains[t] > errors), key=lambda t: (-gains[t], t))[:most]


def fit(texts: list[bytes | None], labels: list[int], voters: int = 150,
        features: int = 400) -> ToxicityModel:
    """Train on labelled texts.

    Voters are the insult lexicon, the patterns, the ``voters`` terms that go most
    clearly with the labels, and the labels themselves as one more voter, whose
    errors the label model can then outvote. The classifier uses the ``features``
    terms that tell the posterior labels apart best. Without both kinds of label
    the lexicon alone gives the first guess.
    """
    gold = np.array(labels, float)
    lexicon = [w.encode() for w in INSULTS]
    if not len(texts):
        return ToxicityModel(dict.fromkeys(lexicon, 3.0), -3.0)
    pool = telling(texts, gold, 4 * max(voters, features))
    at = {t: i for i, t in enumerate(dict.fromkeys(lexicon + pool))}
    fires = np.zeros((len(texts), len(at)), np.float32)
    for i, text in enumerate(texts):
        fires[i, [at[t] for t in terms(alnum_words(text)) & at.keys()]] = 1

    shapes = np.array([[bool(re.search(p, t or b"")) for p in PATTERNS] for t in texts])
    votes = np.column_stack([fires[:, :len(lexicon) + voters], shapes, gold])
    guess = gold if 0 < gold.sum() < len(gold) else fires[:, :len(lexicon)].max(1)
    posterior = label_model(votes, guess)
    gains = clarity(posterior @ fires, (1 - posterior) @ fires, posterior.sum(), len(texts))
    gains[:len(lexicon)] = np.inf
    chosen = np.argsort(-gains, kind="stable")[:len(lexicon) + features]
    weights, bias = logistic(fires[:, chosen], posterior)
    names = list(at)
    return ToxicityModel({names[i]: float(w) for i, w in zip(chosen, weights, strict=True) if w},
                         bias)


def fit_on_tables(docs: DataFrame, labels: DataFrame, most: int = 12_000) -> ToxicityModel:
    """Fit on about ``most`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic``; null labels are left out.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    parts = max(1, -(-known.count() // most))
    sample = docs.select("doc_id", "text").join(
        known.where(F.expr(f"pmod(xxhash64(doc_id), {parts}) = 0")), "doc_id").toArrow()
    return fit(utf8(sample.column("text")), sample.column("toxic").to_pylist())


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold``).

    Every text is read whole. Null and empty texts get the score of a text
    without any known term. Columns of these names in ``docs`` are replaced.
    """
    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    schema = docs.select(*kept).withColumns(
        {"score": F.lit(0.0), "predicted": F.lit(0)}).schema

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = np.array([model.score(t) for t in utf8(batch.column("text"))])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array((scores >= threshold).astype("i4"))],
                [*batch.schema.names, "score", "predicted"])

    return docs.select(*kept).mapInArrow(apply, schema)
