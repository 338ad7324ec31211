"""Gradient boosting for quantiles of the target, on the trees of a fitted mean model.

Spark ML's boosted trees offer squared and absolute loss only.  The bounds of a
demand interval therefore reuse the splits that the mean model has learned and
boost their own leaf values for the quantile (pinball) loss (Friedman, "Greedy
function approximation", 2001):

* start from the quantile of the target;
* for each tree in turn, a leaf's value is the quantile of the residuals of the
  training rows that fall into it;
* add the value, times the learning rate, to the prediction.

All bounds are boosted together.  Residuals are counted in blocks of rows, so a tree takes
two short aggregates: the first finds the range that holds a leaf's quantile, the second
the value within it.  The blocks stay in the executors' storage with the leaves of a few
trees only, as each aggregate reads them whole.  After these trees they are renewed with the
bounds reached so far and the leaves of the next few.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from martlens.session import checkpoint

#: Hundredths of a unit in a range of residuals.
RANGE = 256
#: Residuals that a task counts together.
TOGETHER = 500_000
#: A leaf's number and a residual in hundredths have so many bits in a key.
LEAF_BITS, VALUE_BITS = 16, 44
HALF = 1 << (VALUE_BITS - 1)
#: Trees after which the blocks are renewed; they hold the leaves of as many.
RENEW = 10

#: Some rows: the bounds they have reached, their leaf in each further tree, labels and weights.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass
class QuantileBound:
    """A quantile as ``start + rate × Σ steps[tree][leaf]``."""

    alpha: float
    rate: float
    start: float = 0.0
    steps: list[list[float]] = field(default_factory=list)

    def predict(self, leaves: Column) -> Column:
        """The bound for a row, given its leaf number in every tree."""
        if not self.steps:
            return F.lit(self.start)
        steps = F.from_json(F.lit(json.dumps(self.steps)), "array<array<double>>")
        reached = F.zip_with(steps, F.slice(leaves, 1, len(self.steps)), F.get)
        return F.lit(self.start) + F.lit(self.rate) * F.aggregate(reached, F.lit(0.0), add)


def leaf_blocks(rows: DataFrame) -> DataFrame:
    """The rows in stored blocks, with one piece of ``leaves`` for every ``RENEW`` trees."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            leaves = batch["leaves"].flatten().to_numpy().reshape(len(batch), -1).T.astype("<u2")
            pieces = [leaves[at:at + RENEW].tobytes() for at in range(0, len(leaves), RENEW)]
            parts = [pa.array([batch[c].to_numpy().tobytes()], pa.binary()) for c in ("label", "weight")]
            yield pa.RecordBatch.from_arrays([pa.array([pieces], pa.list_(pa.binary())), *parts], ["leaves", "label", "weight"])

    plain = rows.select(F.col("leaves").cast("array<int>"), F.col("label").cast("double"), F.col("weight").cast("double"))
    return checkpoint(plain.mapInArrow(pack, "leaves array<binary>, label binary, weight binary"))


def blocks_after(stored: DataFrame, start: np.ndarray, steps: list[np.ndarray]) -> RDD[Block]:
    """Stored blocks past the trees of ``steps``, a multiple of ``RENEW``, with the leaves of the next ``RENEW`` trees."""
    def unpack(block: Row) -> Block:
        label = np.frombuffer(block.label)
        leaves = np.concatenate([np.frombuffer(piece, "<u2").reshape(-1, len(label)) for piece in block.leaves])
        return advance((start.repeat(len(label), axis=1), leaves, label, np.frombuffer(block.weight)), steps)

    needed = stored.select(F.slice("leaves", 1, len(steps) // RENEW + 1).alias("leaves"), "label", "weight")
    return needed.rdd.map(unpack).persist(StorageLevel.MEMORY_AND_DISK)


def advance(block: Block, steps: list[np.ndarray]) -> Block:
    """Take the block past its next trees, given each one's steps by bound and leaf."""
    reached, leaves, label, weight = block
    for step, leaf in zip(steps, leaves, strict=False):
        reached = reached + step.take(leaf, axis=1)
    return reached, leaves[len(steps):], label, weight


def tally(leaf: np.ndarray, value: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Total weight of each leaf and value that occur together, with a key made of both."""
    low, span = value.min(), np.ptp(value) + 1
    cells = leaf * span + (value - low)
    if cells.max() < 4 * len(cells):
        total = np.bincount(cells, weight)
        found = np.flatnonzero(total)
        total = total[found]
    else:
        found, place = np.unique(cells, return_inverse=True)
        total = np.bincount(place, weight)
    return (found // span << VALUE_BITS) + found % span + low + HALF, total


def count_residuals(blocks: RDD[Block], bounds: int, steps: list[np.ndarray], by_leaf: bool, within: np.ndarray | None = None) -> pd.DataFrame:
    """Weight of the residuals after ``steps`` by bound, leaf of the tree that follows and range; or else all rows are in leaf 0.

    With ``within``, a range for each bound and leaf, only residuals in these are counted, each value by itself.
    """
    def count(part: Iterator[Block]) -> Iterator[pd.Series]:
        found, held = [[] for _ in range(bounds)], 0
        for block in chain(part, [None]):
            if held and (block is None or held >= TOGETHER):
                for k, rows in enumerate(found):
                    leaf, value, weight = map(np.concatenate, zip(*rows, strict=True))
                    if len(value):
                        keys, total = tally(leaf, value, weight)
                        yield pd.Series(total, keys + (k << LEAF_BITS + VALUE_BITS))
                found, held = [[] for _ in range(bounds)], 0
            if block is not None:
                reached, leaves, label, weight = advance(block, steps)
                leaf = leaves[0].astype(np.int64) if by_leaf else np.zeros(len(label), np.int64)
                for k, bound in enumerate(reached):
                    value = np.rint((label - bound) * 100).astype(np.int64)
                    chosen = slice(None) if within is None else value // RANGE == within[k][leaf]
                    found[k].append((leaf[chosen], value[chosen] // (RANGE if within is None else 1), weight[chosen]))
                held += len(label)

    together = lambda a, b: a.add(b, fill_value=0)
    counted = blocks.mapPartitions(count).treeAggregate(pd.Series([], np.array([], np.int64), float), together, together)
    key = counted.index.to_numpy(np.int64)
    return pd.DataFrame({"bound": key >> VALUE_BITS >> LEAF_BITS, "leaf": key >> VALUE_BITS & ((1 << LEAF_BITS) - 1),
                         "value": (key & (2 * HALF - 1)) - HALF, "weight": counted.to_numpy()})


def leaf_quantiles(blocks: RDD[Block], alphas: list[float], steps: list[np.ndarray], by_leaf: bool = True) -> np.ndarray:
    """For each bound its quantile of the residuals after ``steps`` in every leaf of the next tree, 0 in leaves without rows."""
    by = ["bound", "leaf"]

    def reach(counts: pd.DataFrame, wanted: pd.Series) -> pd.DataFrame:
        """The first value by which the wanted weight is reached, and the weight still wanted before it."""
        counts = counts.sort_values([*by, "value"])
        counts["through"] = counts.groupby(by)["weight"].cumsum()
        counts = counts.join(wanted.rename("wanted"), on=by)
        first = counts[counts["through"] >= counts["wanted"] * (1 - 1e-12)].groupby(by).first()
        return first.assign(wanted=first["wanted"] - first["through"] + first["weight"])

    counts = count_residuals(blocks, len(alphas), steps, by_leaf)
    if counts.empty:
        return np.zeros((len(alphas), 0))
    total = counts.groupby(by)["weight"].sum()
    ranges = reach(counts, total * np.array(alphas)[total.index.get_level_values("bound")])
    within = np.zeros((len(alphas), 1 + counts["leaf"].max()), np.int64)
    within[tuple(zip(*ranges.index, strict=True))] = ranges["value"]
    values = reach(count_residuals(blocks, len(alphas), steps, by_leaf, within), ranges["wanted"])
    found = np.zeros(within.shape)
    found[tuple(zip(*values.index, strict=True))] = values["value"] / 100
    return found


def fit_bounds(rows: DataFrame, alphas: list[float], trees: int, rate: float) -> list[QuantileBound]:
    """Boost one bound per quantile in ``alphas``.

    ``rows`` holds ``leaves`` (an array with the row's leaf number in every tree),
    ``label`` and ``weight`` (how many training rows it stands for).  Residuals are
    counted to the hundredth of a unit.
    """
    bounds = [QuantileBound(a, rate) for a in alphas]
    stored, start = leaf_blocks(rows), np.zeros((len(alphas), 1))
    blocks = blocks_after(stored, start, [])
    found = leaf_quantiles(blocks, alphas, [], by_leaf=False)
    if found.size:
        start = found
    for bound, value in zip(bounds, start[:, 0].tolist(), strict=True):
        bound.start = value
    steps: list[np.ndarray] = []
    for tree in range(trees):
        renewed = tree - tree % RENEW
        if tree == renewed:
            blocks.unpersist()
            blocks = blocks_after(stored, start, [*steps])
        found = leaf_quantiles(blocks, alphas, steps[renewed:])
        for bound, values in zip(bounds, found.tolist(), strict=True):
            bound.steps.append(values)
        steps.append(found * rate)
    blocks.unpersist()
    return bounds
