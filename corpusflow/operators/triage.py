"""Which repair runs are promising: chance that the first attempt passes its tests.

Runs are sorted into cells by the quantiles of two features of their file, its
lines and its lint issues.  Spark counts runs and passes per cell; a small tree
over these counts joins cells whose runs pass equally often.  The runs are
dealt into folds, and each fold is judged by the counts of the others, so no
run takes part in its own estimate.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["line_count", "issue_count"]
QUANTILES = 64
FOLDS = 5
MIN_GAIN = 8.0  # log-likelihood a split must win; chance alone very rarely gives as much


def _likelihood(runs: np.ndarray, passed: np.ndarray) -> np.ndarray:
    """Log-likelihood of the passes when all runs of a group have its own pass rate."""
    failed = runs - passed
    with np.errstate(divide="ignore", invalid="ignore"):
        return sum(np.where(part > 0, part * np.log(part / runs), 0.0) for part in (passed, failed))


def pass_chances(runs: np.ndarray, passed: np.ndarray, min_gain: float = MIN_GAIN) -> np.ndarray:
    """Chance to pass in each cell of a grid, from its counts of known runs and of passed ones."""
    total = runs.sum()
    prior = (passed.sum() + 1.0) / (total + 2.0)
    chances = np.full(runs.shape, prior)
    todo = [(slice(0, runs.shape[0]), slice(0, runs.shape[1]))] if total else []
    while todo:
        cell = todo.pop()
        n, k = runs[cell], passed[cell]
        chances[cell] = (k.sum() + prior) / (n.sum() + 1.0)
        best, parts = min_gain, []
        for axis in (0, 1):
            left_n, left_k = n.sum(axis=1 - axis).cumsum()[:-1], k.sum(axis=1 - axis).cumsum()[:-1]
            if not len(left_n):
                continue
            gain = (_likelihood(left_n, left_k) + _likelihood(n.sum() - left_n, k.sum() - left_k)
                    - _likelihood(n.sum(), k.sum()))
            at = int(np.argmax(gain))
            if gain[at] > best:
                middle = cell[axis].start + at + 1
                halves = slice(cell[axis].start, middle), slice(middle, cell[axis].stop)
                best, parts = gain[at], [(h, cell[1]) if axis == 0 else (cell[0], h) for h in halves]
        todo += parts
    return chances


def _cell(feature: str, edges: Column) -> Column:
    """0 without a value, else 1 more than the number of edges below it."""
    below = F.size(F.filter(edges, lambda e: e < F.col(feature)))
    return F.when(F.col(feature).isNull(), 0).otherwise(below + 1)


def learn(runs: DataFrame) -> DataFrame:
    """The model: a row per fold with ``chances``, the pass chance in each cell, and the quantile ``edges``.

    ``runs`` needs ``run_id``, ``passed`` (null: not known) and the features
    (null: not known).  Fold -1 has learned from all runs and serves later ones.
    """
    steps = [i / QUANTILES for i in range(1, QUANTILES)]
    found = runs.agg(*[F.percentile_approx(F.col(f).cast("double"), steps, 10_000).alias(f) for f in FEATURES]).first()
    edges = [sorted(set(found[f] or [])) for f in FEATURES]
    cells = [_cell(f, F.lit(e).cast("array<double>")).alias(f) for f, e in zip(FEATURES, edges)]
    counts = np.zeros((2, FOLDS, *[len(e) + 2 for e in edges]))
    # At most FOLDS x 65 x 65 rows, however many runs there are.
    for r in (runs.filter(F.col("passed").isNotNull()).select(fold().alias("fold"), "passed", *cells)
              .groupBy("fold", *FEATURES).agg(F.count(F.lit(1)).alias("runs"), F.count_if("passed").alias("passes"))
              .collect()):
        counts[:, r["fold"], r[FEATURES[0]], r[FEATURES[1]]] = r["runs"], r["passes"]
    everything = counts.sum(axis=1)
    models = [(-1, pass_chances(*everything))] + [(f, pass_chances(*(everything - counts[:, f]))) for f in range(FOLDS)]
    return runs.sparkSession.createDataFrame(
        [(f, chances.tolist(), edges) for f, chances in models],
        "fold int, chances array<array<double>>, edges array<array<double>>")


def fold() -> Column:
    return F.pmod(F.xxhash64("run_id"), F.lit(FOLDS)).cast("int")


def estimate(runs: DataFrame, model: DataFrame, own_fold: Column | None = None) -> DataFrame:
    """``run_id``, ``passed`` and ``p_pass`` of every run; ``own_fold`` is the fold a run was dealt to (-1: a new run)."""
    lines, issues = (_cell(f, F.col("edges")[i]) for i, f in enumerate(FEATURES))
    own_fold = F.lit(-1) if own_fold is None else own_fold
    return (runs.withColumn("fold", own_fold).join(F.broadcast(model), "fold")  # the model has FOLDS + 1 rows
            .select("run_id", "passed", F.col("chances")[lines][issues].alias("p_pass")))
