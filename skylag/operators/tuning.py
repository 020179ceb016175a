"""Cross-validated grid search for both delay models.

Three folds of the training rows come from ``prepare.fold_of`` (a hash of the row
identity, so copies share a fold). For each fold the features are scaled on
the other two folds, once for all grid points. All points of all folds are fitted side
by side (``joint_fits``), so a pass over the rows serves a step of each, and points that
differ only in max_iter are one fit, read off on its way. Each point is scored on the held
out fold by exact AUC. ``search`` also fits every point on all rows in the same passes, so that
the chosen one needs no fit of its own.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylag.operators import joint_fits, models
from skylag.operators.prepare import NUM_FOLDS, with_fold

# Grids of the original tuning, in listed order.
REG_PARAMS = [0.01, 0.1, 0.5]
ELASTIC_NET_PARAMS = [0.0, 0.5, 1.0]
MAX_ITERS = [10, 50, 100]

RESULT_SCHEMA = ("model string, reg_param double, elastic_net_param double, max_iter int, "
                 "avg_auc double, chosen boolean")


def lr_grid() -> list[tuple[float, float, int]]:
    return list(itertools.product(REG_PARAMS, ELASTIC_NET_PARAMS, MAX_ITERS))


def svm_grid() -> list[tuple[float, None, int]]:
    return [(r, None, m) for r, m in itertools.product(REG_PARAMS, MAX_ITERS)]


def _runs(points: list[tuple[str, tuple]]) -> list[list[int]]:
    """Group grid indexes that differ only in max_iter, in ascending max_iter."""
    groups: dict[tuple, list[int]] = {}
    for i, (model, (reg, en, _)) in enumerate(points):
        groups.setdefault((model, reg, en), []).append(i)
    return [sorted(ix, key=lambda i: points[i][1][2]) for ix in groups.values()]


@dataclass
class Search:
    """A finished grid search: its table, and the chosen models."""
    table: DataFrame
    blocks: joint_fits.Blocks
    chosen: dict[tuple[str, tuple[int, ...]], tuple[joint_fits.Fit, np.ndarray]]  # by model and folds left out

    def point(self, model: str) -> dict:
        return chosen_point(self.table, model)

    def fitted(self, model: str, without: tuple[int, ...] = ()) -> models.FittedModel:
        """The chosen ``model`` of all rows but those of the folds ``without``."""
        point = self.point(model)
        estimator = models.logistic(**point) if model == "lr" else models.linear_svm(**point)
        return joint_fits.as_fitted(self.table.sparkSession, self.blocks, *self.chosen[(model, without)], estimator)


def search(spark: SparkSession, rows: DataFrame, kinds: tuple[str, ...] = ("lr", "svm"), lr_points=None, svm_points=None,
           wholes: tuple[tuple[int, ...], ...] = ((),)) -> Search:
    """The grid search of ``cross_validate``, with the refit of the chosen points.

    The chosen point of each model is also fitted on all rows but those of the folds in each of
    ``wholes``. Before it is known, all points take these steps in the passes that the search
    makes anyway; afterwards only the chosen one goes on, if it has steps left. Folds from
    NUM_FOLDS up are rows that the search itself must not see.
    """
    points: list[tuple[str, tuple]] = []
    if "lr" in kinds:
        points += [("lr", p) for p in (lr_points or lr_grid())]
    if "svm" in kinds:
        points += [("svm", p) for p in (svm_points or svm_grid())]
    blocks = joint_fits.pack(rows if "fold" in rows.columns else with_fold(rows))
    unseen = tuple(sorted({fold for fold, _ in blocks.counts if fold >= NUM_FOLDS}))
    folds = [(fold, *unseen) for fold in range(NUM_FOLDS)]
    fits, at = [], {}  # at: the fit of each point, by folds left out
    for without, run in itertools.product(dict.fromkeys([*folds, *wholes]), _runs(points)):
        model, (reg, share, _) = points[run[0]]
        l1 = reg * (share or 0.0)
        at |= {(without, i): len(fits) for i in run}
        fits.append(joint_fits.Fit(model, without, l1, reg - l1, [points[i][1][2] for i in run]))
    try:
        fitting = joint_fits.SideBySide(blocks, fits)
        fitting.run({i: max(fit.stops) for i, fit in enumerate(fits) if fit.without in folds}, range(len(fits)))
        judged, found = {}, []
        for (without, i), fit in at.items():
            if without in folds:
                weights = fitting.weights(fit, points[i][1][2])
                # A fit that has converged gives one model for every larger max_iter.
                if not found or found[-1][1] != without[0] or not np.array_equal(found[-1][2], weights):
                    found.append((points[i][0], without[0], weights))
                judged[(without[0], i)] = len(found) - 1
        aucs = joint_fits.held_out_aucs(blocks, found)
        table = _table(spark, points, {key: aucs[i] for key, i in judged.items()})
        best = [i for i, row in enumerate(table.collect()) if row.chosen] if wholes else []
        needed = {(points[i][0], without): (at[(without, i)], points[i][1][2]) for i in best for without in wholes}
        fitting.run(dict(needed.values()))
    finally:
        blocks.rows.unpersist()
    return Search(table, blocks, {key: (fits[i], fitting.weights(i, steps)) for key, (i, steps) in needed.items()})


def cross_validate(spark: SparkSession, train: DataFrame, models: tuple[str, ...] = ("lr", "svm"),
                   lr_points=None, svm_points=None) -> DataFrame:
    """Mean held-out AUC of every grid point, one row each, with the chosen point marked.

    ``train`` is the training side of the split; a ``fold`` column, when present,
    is used as is (one written with the rows saves hashing on every pass). Chosen: highest avg_auc per model,
    ties to the earlier point in grid order (reg_param, elastic_net_param, max_iter).
    """
    return search(spark, train, models, lr_points, svm_points, wholes=()).table


def _table(spark: SparkSession, points: list[tuple[str, tuple]], aucs: dict[tuple[int, int], float | None]) -> DataFrame:
    rows = []
    for i, (model, (reg, en, iters)) in enumerate(points):
        fold_aucs = [aucs[(f, i)] for f in range(NUM_FOLDS)]
        avg = None if any(a is None for a in fold_aucs) else sum(fold_aucs) / len(fold_aucs)
        rows.append((model, i, float(reg), None if en is None else float(en), int(iters), avg))
    table = spark.createDataFrame(
        rows, "model string, ord int, reg_param double, elastic_net_param double, "
              "max_iter int, avg_auc double")
    # One row per grid point (36): ranking them on one task is bounded by the grid.
    w = Window.partitionBy("model").orderBy(F.col("avg_auc").desc_nulls_last(), F.col("ord"))
    return (table.withColumn("chosen", F.row_number().over(w) == 1)
            .orderBy("model", "ord").drop("ord"))


def best_params(cv: DataFrame) -> DataFrame:
    """Chosen settings per model: lr has regParam, elasticNetParam, maxIter; svm regParam, maxIter."""
    chosen = cv.where(F.col("chosen"))
    lr = chosen.where(F.col("model") == "lr").select("model", F.inline(F.array(
        F.struct(F.lit("regParam").alias("param"), F.col("reg_param").alias("value")),
        F.struct(F.lit("elasticNetParam").alias("param"), F.col("elastic_net_param").alias("value")),
        F.struct(F.lit("maxIter").alias("param"), F.col("max_iter").cast("double").alias("value")))))
    svm = chosen.where(F.col("model") == "svm").select("model", F.inline(F.array(
        F.struct(F.lit("regParam").alias("param"), F.col("reg_param").alias("value")),
        F.struct(F.lit("maxIter").alias("param"), F.col("max_iter").cast("double").alias("value")))))
    return lr.unionByName(svm)


def chosen_point(cv: DataFrame, model: str) -> dict:
    row = cv.where((F.col("model") == model) & F.col("chosen")).first()
    out = {"reg_param": row["reg_param"], "max_iter": row["max_iter"]}
    if model == "lr":
        out["elastic_net_param"] = row["elastic_net_param"]
    return out
