"""Toxicity scores by weak supervision.

Words (a lexicon) and word beginnings (patterns) that labelled toxic documents
use far more than others become voters. A voter votes toxic on the documents
that contain it and abstains elsewhere. A generative label model then estimates from all votes
how often each voter is right and which voters repeat each other, with the
given label as one voter among them, and gives each document a posterior label. A linear classifier is
trained on the posteriors and scores all documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.sources.tables import read_table

#: Labelled documents that voters and weights are fitted on, at most; chosen by a hash of their id.
LABELLED_ROWS = 20_000
#: Lengths of the word beginnings.
BEGINNINGS = (3, 4, 5, 6, 7, 8)
#: How many times more often than others toxic documents must use a voter.
LIFT = 8.0
#: Toxic documents that must use a voter, and different words that must precede it there: this many, and this share of all toxic ones.
USES, USE_SHARE = 3, 0.004
THRESHOLD = 0.7

_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def signs_of(word: str) -> list[str]:
    """The word itself, marked as whole, and its beginnings."""
    return [f"{word}$", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


@dataclass
class Classifier:
    """Voters, the linear weights of their votes, and the intercept."""

    weights: dict[str, float]
    intercept: float

    def __post_init__(self) -> None:
        self.heads = {v[:3] for v in self.weights}

    def votes(self, text: str | None) -> list[str]:
        """The voters that fire on a text, sorted."""
        known = self.weights.keys()
        found = set()
        for word in set(words_of(text)):
            if f"{word}$"[:3] in self.heads:  # few words begin like a voter
                found.update(s for s in signs_of(word) if s in known)
        return sorted(found)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-self.intercept - sum(self.weights[v] for v in self.votes(text)))))


def label_model(votes: np.ndarray, given: np.ndarray, rounds: int = 15) -> np.ndarray:
    """Posterior probability of the toxic class per row of a 0/1 vote matrix.

    The given label is one more voter, which votes for either class; the
    others vote toxic or abstain. Each round estimates from the posteriors how
    often each voter is right and which voters repeat each other; voters that
    do share one vote. A row on which all abstain has only the given label.
    """
    posterior = np.where(given, 0.9, 0.1)
    for _ in range(rounds):
        trust = (posterior[given].sum() + (1 - posterior[~given]).sum() + 1) / (len(given) + 2)
        right = (posterior @ votes + 1) / (votes.sum(axis=0) + 2)
        spread = np.sqrt(votes.sum(axis=0)) + 1e-9
        repeats = votes.T @ votes / spread[:, None] / spread
        np.fill_diagonal(repeats, 1)
        share = 1 / repeats.sum(axis=0)
        odds = np.where(given, 1, -1) * np.log(trust / (1 - trust)) + votes @ (share * np.log(right / (1 - right)))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def linear_fit(votes: np.ndarray, target: np.ndarray, penalty: float = 0.3, steps: int = 25) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton steps."""
    x = np.hstack([votes, np.ones((len(votes), 1))]).astype(np.float64)
    weights, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (target - p) - ridge * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, gradient)
        weights = weights + step * min(1.0, 4 / (np.abs(step).max() + 1e-12))
    return weights[:-1], float(weights[-1])


def _counts(docs: DataFrame, known: set[str] | None) -> DataFrame:
    """Per sign: documents, and distinct preceding words (which copies of one document share)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs: Counter = Counter()
            for text in batch.column(0).to_pylist():
                words = words_of(text)
                if known is None:
                    pairs.update({(s, before) for before, w in zip(["", *words], words, strict=False) for s in signs_of(w)})
                else:
                    pairs.update({(s, "") for w in set(words) for s in signs_of(w) if s in known})
            signs, befores = zip(*pairs, strict=True) if pairs else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(signs, pa.string()), pa.array(befores, pa.string()), pa.array(list(pairs.values()), pa.int64())],
                ["sign", "before", "n"],
            )

    return docs.select("text").mapInArrow(count, "sign string, before string, n long")


def fit(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> Classifier:
    """Fit on documents (``doc_id``, ``text``) with labels (``doc_id``, ``toxic``); at most ``rows`` of them.

    Rows without a label are ignored. Without toxic documents there are no
    voters, and every text scores near 0.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(rows)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    toxic, clean = labelled.where("toxic = 1"), labelled.where("toxic != 1")
    totals = {r["toxic"] == 1: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    n_toxic, n_clean = totals.get(True, 0), totals.get(False, 0)
    shown = _counts(toxic, None).groupBy("sign").agg(F.count_distinct("before").alias("contexts"))
    least = max(USES, USE_SHARE * n_toxic)
    # A sign needs that many contexts, so their number has a bound that the sample sets.
    known = {r["sign"] for r in shown.where(F.col("contexts") >= least).collect()}
    used, others = (
        {r["sign"]: r["n"] for r in _counts(part, known).groupBy("sign").agg(F.sum("n").alias("n")).collect()} for part in (toxic, clean)
    )
    lift = {s: n / n_toxic / ((others.get(s, 0) + 0.5) / (n_clean + 1)) for s, n in used.items() if n >= least}
    voters = sorted((s for s in lift if lift[s] >= LIFT), key=lambda s: (-used[s] * np.log(lift[s]), s))
    if not voters:
        return Classifier({}, -5.0)
    probe = Classifier(dict.fromkeys(voters, 0.0), 0.0)
    index = {v: i for i, v in enumerate(voters)}

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[index[v] for v in probe.votes(t)] for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int64())), batch.column(1)], ["votes", "toxic"])

    cast = labelled.select("text", F.col("toxic") == 1).mapInArrow(vote, "votes array<long>, toxic boolean").collect()
    matrix = np.zeros((len(cast), len(voters)), np.float32)
    for i, row in enumerate(cast):
        matrix[i, row["votes"]] = 1
    posterior = label_model(matrix, np.array([row["toxic"] for row in cast]))
    weights, intercept = linear_fit(matrix, posterior)
    return Classifier(dict(zip(voters, map(float, weights), strict=True)), intercept)


def score_documents(docs: DataFrame, model: Classifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` of every row; a null text scores as an empty one."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], [id_col, "score"])

    return docs.select(id_col, text_col).mapInArrow(score, docs.select(id_col).schema.add("score", "double"))


def drop_toxic(docs: DataFrame, model: Classifier, threshold: float = THRESHOLD, text_col: str = "text") -> DataFrame:
    """The documents that score below the threshold, all columns kept."""
    names = docs.columns

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(names.index(text_col)).to_pylist()
            yield batch.filter(pa.array([model.score(t) < threshold for t in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out(id_col: str = "doc_id") -> Column:
    """A third of the documents, whose labels are never learned from."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def fit_tables(spark: SparkSession, sf_dir: str) -> Classifier:
    """Fit on the labelled documents that aren't held out."""
    return fit(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels").where(~held_out()))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a classifier fitted on two thirds of the labels."""
    scored = score_documents(read_table(spark, sf_dir, "documents"), fit_tables(spark, sf_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
