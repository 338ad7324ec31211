"""Quality grades by ordinal cumulative-link regression on hashed text.

Graded ratings are ordered: 0 abusive, 1 poor, 2 good.  One weight vector over
hashed features gives every text a position ``s`` on a quality line, and ordered
thresholds ``t0 < t1`` cut the line into grades: ``P(grade <= k) = sigmoid(t_k - s)``.
The model is fitted on a bounded sample of the rated texts and then grades every text.

Features are the distinct words of the whole text in lower case, plus a few
tokens for its shape: one for each twentieth that capitals, symbols or words said
twice in a row make up.  An L1
penalty leaves weights only on features that tell grades apart.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.sources.tables import read_table

BUCKETS = 1 << 18
GRADES = 3
WORD = re.compile(r"[^\W\d_]+")


def text_features(text: str | None) -> set[int]:
    """Hashed features of a whole text; none for a text without a word."""
    words = WORD.findall(text or "")
    if not words:
        return set()
    lower = set(map(str.lower, words))
    n = len(words)
    symbols = len(text) - sum(map(len, words)) - text.count(" ") - text.count("\n")
    shape = {"capitals": sum(map(str.isupper, words)) / n, "symbols": symbols / len(text),
             "echoes": sum(map(eq, words, words[1:])) / n}
    tokens = [f"{name} {step}" for name, share in shape.items() for step in range(1, int(20 * share) + 1)]
    crc = zlib.crc32
    return {crc(w.encode("utf-8", "replace")) % BUCKETS for w in (*lower, *tokens)}


@dataclass(frozen=True)
class GradeModel:
    """Non-zero feature weights and the ordered thresholds between grades."""

    weights: dict[int, float]
    thresholds: tuple[float, ...]

    def grade(self, text: str | None) -> tuple[float, float]:
        """Expected grade and probability of the best grade; (0, 0) for a text without a word."""
        features = text_features(text)
        if not features:
            return 0.0, 0.0
        s = sum(self.weights[f] for f in self.weights.keys() & features)
        above = [1 / (1 + math.exp(min(700.0, max(-700.0, t - s)))) for t in self.thresholds]
        return sum(above), above[-1]


def fit_grades(features: list[np.ndarray], grades: np.ndarray, *, epochs: int = 20, rate: float = 0.2,
               penalty: float = 2.0, batch: int = 128, seed: int = 7) -> GradeModel:
    """Fit weights and thresholds by proximal AdaGrad; ``penalty`` is the L1 weight of the summed loss."""
    n = len(grades)
    counts = np.bincount(grades, minlength=GRADES) + 1.0
    below = np.cumsum(counts / counts.sum())[:-1]
    cuts = np.log(below / (1 - below))  # thresholds that give the plain grade shares at s = 0
    w, seen, cut_seen = np.zeros(BUCKETS), np.full(BUCKETS, 1e-3), np.full(GRADES - 1, 1e-3)
    rng = np.random.default_rng(seed)
    for _ in range(epochs if n else 0):
        order = rng.permutation(n)
        for at in range(0, n, batch):
            rows = order[at:at + batch]
            sizes = np.array([len(features[i]) for i in rows])
            flat = np.concatenate([features[i] for i in rows]).astype(np.int64)
            doc = np.repeat(np.arange(len(rows)), sizes)
            s = np.bincount(doc, weights=w[flat], minlength=len(rows))
            y = grades[rows]
            edges = np.concatenate([[-np.inf], cuts, [np.inf]])
            with np.errstate(over="ignore"):
                upper, lower = 1 / (1 + np.exp(s - edges[y + 1])), 1 / (1 + np.exp(s - edges[y]))
            mass = np.maximum(upper - lower, 1e-9)
            slope = 1 - upper - lower  # of the loss along s
            touched, where = np.unique(flat, return_inverse=True)
            g = np.bincount(where, weights=slope[doc])
            seen[touched] += g * g
            step = rate / np.sqrt(seen[touched])
            moved = w[touched] - step * g
            w[touched] = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty * len(rows) / n, 0)
            for k in range(GRADES - 1):
                gc = (np.where(y == k + 1, lower * (1 - lower) / mass, 0)
                      - np.where(y == k, upper * (1 - upper) / mass, 0)).sum()
                cut_seen[k] += gc * gc
                cuts[k] -= rate * gc / math.sqrt(cut_seen[k])
            cuts = np.maximum.accumulate(cuts)
    kept = np.flatnonzero(w)
    return GradeModel(dict(zip(kept.tolist(), w[kept].tolist(), strict=True)), tuple(cuts.tolist()))


def ratings(labels: DataFrame) -> DataFrame:
    """One grade per rated document from its quality and abuse marks; unclear or missing marks give no rating."""
    grade = (F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1)
             .when((F.col("quality") == 1) & (F.col("toxic") == 0), 2))
    return (labels.select("doc_id", grade.alias("grade")).where("doc_id IS NOT NULL AND grade IS NOT NULL")
            .groupBy("doc_id").agg(F.min("grade").alias("grade")))


def train_grades(documents: DataFrame, labels: DataFrame, sample_size: int = 12_000) -> GradeModel:
    """Fit the model on about ``sample_size`` rated documents, chosen by a hash of their id.

    Only hashed features of the sample reach the driver, never texts.
    """
    rated = ratings(labels)
    share = min(1.0, sample_size / max(1, rated.count()))
    sample = rated.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"grade": b["grade"], "features": [sorted(text_features(t)) for t in b["text"]]})

    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    rows = (texts.join(F.broadcast(sample), "doc_id").select("text", "grade")
            .mapInPandas(features, "grade int, features array<int>").toArrow())
    lists = rows.column("features").combine_chunks()
    flat, ends = lists.flatten().to_numpy(), np.cumsum([len(x) for x in lists]).astype(int)
    parts = np.split(flat, ends[:-1]) if len(ends) else []
    filled = [i for i, p in enumerate(parts) if len(p)]
    return fit_grades([parts[i] for i in filled], rows.column("grade").to_numpy()[filled].astype(int))


def grade_columns(model: GradeModel, text: Column) -> Column:
    """Struct of ``expected_grade`` and ``p_good`` for a text column."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("expected_grade double, p_good double")
    def grade(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(shared.value.grade, texts), columns=["expected_grade", "p_good"], dtype=float)

    return grade(text.cast("string"))


def grade_documents(documents: DataFrame, model: GradeModel, min_good: float = 0.5) -> DataFrame:
    """Grade every document: ``doc_id``, ``expected_grade`` (0 to 2), ``p_good`` and ``kept``.

    A document is kept when its probability of the best grade is at least
    ``min_good``.  Null, empty and wordless texts get grade 0 and are not kept;
    repeated rows are graded alike; other columns are ignored.
    """
    graded = documents.select("doc_id", grade_columns(model, F.col("text")).alias("g"))
    return graded.select("doc_id", "g.expected_grade", "g.p_good", (F.col("g.p_good") >= min_good).alias("kept"))


def keep_good(documents: DataFrame, model: GradeModel, min_good: float = 0.5) -> DataFrame:
    """The documents that :func:`grade_documents` keeps, with all their columns."""
    return documents.where(grade_columns(model, F.col("text"))["p_good"] >= min_good)


def grade_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the rated documents and grade all documents."""
    documents = read_table(spark, tables_dir, "documents")
    return grade_documents(documents, train_grades(documents, read_table(spark, tables_dir, "labels")))
