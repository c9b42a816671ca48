"""Score texts for toxicity with a factorization machine over hashed terms."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cornice.llm.common import read_table
from cornice.llm.rolling import RangeHashes
from cornice.llm.words import plain_words, word_ranges

TERM_BITS = 20
STEM_BYTES = (4, 5, 6)
MOST_TERMS = 4096
LEAST_CHI_SQUARE = 16.0
FEWEST_DOCUMENTS = 3
PAIRED_TERMS = 2048  # the most frequent terms, whose pairs are looked at too
PAIR_CHI_SQUARE = 50.0  # for two million pairs; chance alone gives one in a thousand samples
FEWEST_PAIRS = 20
FACTORS = 8
SAMPLE_PER_LABEL = 6000
EPOCHS = 30
HELD_OUT = "pmod(crc32(cast(doc_id as string)), 5) = 0"


def text_terms(text: str | None) -> np.ndarray:
    """Hashed terms of a whole text, each once: its words and the stems of longer words."""
    plain = np.frombuffer(plain_words(text), dtype=np.uint8)
    starts, ends = word_ranges(plain)
    hashes, kinds = RangeHashes(plain), []
    for kind, width in enumerate((None, *STEM_BYTES)):
        long = ends - starts > (width or 0)
        stop = ends[long] if width is None else starts[long] + width
        kinds.append((hashes.of(starts[long], stop) * np.uint64(2 * kind + 1)) >> np.uint64(64 - TERM_BITS))
    return np.unique(np.concatenate(kinds)).astype(np.int32)


@dataclass
class FactorizationMachine:
    """Logistic model of the terms present in a text and of their pairs."""

    places: np.ndarray  # weight row of each hashed term, -1 for terms without one
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: str | None) -> float:
        at = self.places[text_terms(text)]
        at = at[at >= 0]
        factors = self.factors[at]
        pairs = 0.5 * (factors.sum(axis=0) ** 2 - (factors**2).sum(axis=0)).sum()
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[at].sum() + pairs, -30, 30))))


def telling_pairs(terms: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Terms that say something about the label together with another one, the strongest pairs first.

    A pair counts by how far the labels of the texts with both terms are from
    what either term alone lets expect; so a telling term doesn't bring along
    every common one.  Only terms that some texts lack can tell anything, and
    copies of a text count once.
    """
    first = sorted({found.tobytes(): i for i, found in enumerate(terms)}.values())
    terms, labels = [terms[i] for i in first], labels[first]
    seen = np.bincount(np.concatenate(terms), minlength=1 << TERM_BITS)
    usual = np.argsort(-np.where(seen < 0.9 * len(labels), seen, 0), kind="stable")[:PAIRED_TERMS]
    usual = usual[seen[usual] >= FEWEST_PAIRS]
    places = np.full(1 << TERM_BITS, -1, dtype=np.int16)
    places[usual] = np.arange(len(usual))
    both = np.zeros((2, len(usual), len(usual)), dtype=np.float32)
    for label in (0, 1):
        rows = [places[t][places[t] >= 0] for t, own in zip(terms, labels) if own == label]
        for start in range(0, len(rows), 1024):
            x = np.zeros((len(rows[start : start + 1024]), len(usual)), dtype=np.float32)
            for line, row in zip(x, rows[start : start + 1024]):
                line[row] = 1
            both[label] += x.T @ x
    n, toxic = both.sum(axis=0), both[1]
    rate = (np.diag(toxic) + labels.mean()) / (np.diag(n) + 1)
    surprise = (toxic - n * rate) ** 2 / np.maximum(n * rate * (1 - rate), 1)
    surprise = np.triu(np.where(n >= FEWEST_PAIRS, np.minimum(surprise, surprise.T), 0), 1)
    first, second = np.nonzero(surprise >= PAIR_CHI_SQUARE)
    order = np.argsort(-surprise[first, second], kind="stable")
    found = usual[np.stack([first[order], second[order]], axis=1).ravel()]
    return found[np.sort(np.unique(found, return_index=True)[1])]


def choose_terms(terms: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The hashed terms that say most about the label by chi-square, alone or in pairs; pairs take a quarter at most."""
    with_label = np.zeros((2, 1 << TERM_BITS))
    for found, label in zip(terms, labels):
        with_label[label, found] += 1
    total, (clean, toxic) = np.bincount(labels, minlength=2), with_label
    n, seen = len(labels), clean + toxic
    expected = seen * total[1] / n
    spread = expected * (1 - seen / n) * total[0] / n
    chi_square = np.divide((toxic - expected) ** 2, spread, out=np.zeros_like(spread), where=spread > 0)
    best = np.argsort(-chi_square, kind="stable")[:MOST_TERMS]
    alone = best[(chi_square[best] >= LEAST_CHI_SQUARE) & (seen[best] >= FEWEST_DOCUMENTS)]
    paired = np.setdiff1d(telling_pairs(terms, labels)[: MOST_TERMS // 4], alone)
    return np.concatenate([alone[: MOST_TERMS - len(paired)], paired])


def fit_machine(terms: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS) -> FactorizationMachine:
    """Fit by Adam on batches; with one kind of label only, every text scores as that kind."""
    chosen = choose_terms(terms, labels) if len(set(labels.tolist())) == 2 else np.empty(0, np.int64)
    places = np.full(1 << TERM_BITS, -1, dtype=np.int16)
    places[chosen] = np.arange(len(chosen))
    rng = np.random.default_rng(1)
    rate = (labels.sum() + 1) / (len(labels) + 20)
    params = [np.array([np.log(rate / (1 - rate))]), np.zeros(len(chosen)), rng.normal(0, 0.02, (len(chosen), FACTORS))]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in params]
    rows, step = [places[t][places[t] >= 0] for t in terms], 0
    for _ in range(epochs if len(chosen) else 0):
        for batch in np.array_split(rng.permutation(len(rows)), len(rows) // 256 + 1):
            x = np.zeros((len(batch), len(chosen)))
            for line, row in zip(x, batch):
                line[rows[row]] = 1
            bias, weights, factors = params
            sums = x @ factors
            z = bias + x @ weights + 0.5 * (sums**2 - x @ factors**2).sum(axis=1)
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[batch]) / len(batch)
            seen = x.T @ error
            slopes = [error.sum(keepdims=True), seen + 1e-5 * weights, x.T @ (error[:, None] * sums) - seen[:, None] * factors + 1e-4 * factors]
            step += 1
            for param, slope, (mean, square) in zip(params, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                param -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return FactorizationMachine(places, float(params[0][0]), params[1], params[2])


def train(docs: DataFrame, labels: DataFrame, sample_per_label: int = SAMPLE_PER_LABEL) -> FactorizationMachine:
    """Fit on labelled documents outside the held-out fifth.

    At most ``sample_per_label`` documents of each label are taken, in order of
    a hash of doc_id; that bounds what reaches the driver.
    """
    usable = labels.where(f"toxic in (0, 1) and not {HELD_OUT}").select("doc_id", "toxic")
    known = usable.join(docs.select("doc_id"), "doc_id", "left_semi")
    halves = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id")).limit(sample_per_label) for k in (0, 1)]
    sample = halves[0].union(halves[1]).dropDuplicates(["doc_id"])
    terms = F.pandas_udf(lambda texts: texts.map(lambda t: text_terms(t).tobytes()), "binary")
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", terms("text").alias("terms")).toPandas()
    return fit_machine([np.frombuffer(t, np.int32) for t in rows["terms"]], rows["toxic"].to_numpy(dtype=np.int64))


def toxicity_score(machine: FactorizationMachine) -> Column:
    """The score of column ``text``: 0 to 1, higher for likelier toxic; null texts score as empty ones."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(machine.score).astype("float64")

    return score(F.col("text").cast("string"))


def keep_clean(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below one half, all columns as they were."""
    return docs.where(toxicity_score(train(docs, labels)) < 0.5)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and prediction of every document, with the held-out fifth marked."""
    docs = read_table(spark, folder, "documents")
    machine = train(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", F.expr(HELD_OUT).alias("held_out"), toxicity_score(machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
