"""Many linear delay models fitted side by side on one copy of the rows.

Rows are packed once into blocks of numbers. Each step of all fits is a single pass over
them: a task adds up the losses and slopes of every model that still moves, and only these
sums, as long as a feature vector, come back. Objectives, scaling and stopping rules are those
of MLlib's ``LogisticRegression`` and ``LinearSVC``, so a point fitted alone gives the same model,
and ``as_fitted`` hands a fit over as MLlib's own model.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Generator, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import LinearSVCModel, LogisticRegressionModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.operators import models
from skylag.operators.features import fit_index, known_features
from skylag.operators.prepare import CATEGORICAL, NUMERIC

MEMORY = 10  # steps that a fit remembers of its way
ROWS_PER_PARTITION = 400_000
SCORES_PER_RANGE = 1_000_000


@dataclass
class Blocks:
    """Packed rows: (fold, labels, category codes, numbers) per block, and what the codes stand for."""
    rows: RDD
    values: list[list[str]]  # of each category, by code
    counts: dict[tuple[int, int], int]  # rows per fold and label
    base: np.ndarray = field(default_factory=lambda: np.zeros(0))  # numbers near the data, so that squares stay exact enough
    sums: dict[int, np.ndarray] = field(default_factory=dict)  # per fold: rows of each value and sums over the base, then squares

    @property
    def sizes(self) -> list[int]:
        return [len(values) for values in self.values]


@dataclass
class Fit:
    """One model to fit on all folds but those of ``without``, read off after each of the ``stops`` steps."""
    kind: str  # 'lr' or 'svm'
    without: int | tuple[int, ...]
    l1: float
    l2: float
    stops: list[int]
    tol: float = 1e-6

    def __post_init__(self) -> None:
        self.without = (self.without,) if isinstance(self.without, int) else self.without


def pack(train: DataFrame) -> Blocks:
    """Blocks of the rows of ``train`` (label, fold and the nine features), persisted.

    ``train`` is read three times, best from a written table. Rows are packed where they are
    read; only blocks are dealt out evenly, so no single row is shuffled.
    """
    counts = {(r.fold, r.label): r["count"] for r in train.groupBy("fold", "label").count().collect()}
    cores = train.sparkSession.sparkContext.defaultParallelism
    partitions = cores * math.ceil(max(1, sum(counts.values())) / (cores * ROWS_PER_PARTITION))
    values = [list(v) for v in fit_index(train, CATEGORICAL).labelsArray]

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [pa.array(v, pa.string()) for v in values]
        for batch in batches:
            folds, labels = (batch[c].to_numpy(zero_copy_only=False) for c in ("fold", "label"))
            codes = np.stack([pc.index_in(batch[c].cast(pa.string()), v).to_numpy(zero_copy_only=False)
                              for c, v in zip(CATEGORICAL, known)]).astype(np.int32)
            numbers = np.stack([batch[c].to_numpy(zero_copy_only=False) for c in NUMERIC]).astype(np.float64)
            for fold in np.unique(folds):
                at = np.flatnonzero(folds == fold)
                yield pa.RecordBatch.from_pydict({
                    "fold": pa.array([fold], pa.int32()), "labels": [labels[at].astype(np.int8).tobytes()],
                    "codes": [codes[:, at].tobytes()], "numbers": [numbers[:, at].tobytes()]})

    rows = (train.select("fold", "label", *CATEGORICAL, *NUMERIC)
            .mapInArrow(packed, "fold int, labels binary, codes binary, numbers binary").repartition(partitions))
    blocks = Blocks(rows.rdd.map(tuple).persist(StorageLevel.MEMORY_AND_DISK), values, counts)
    _add_up(blocks)
    return blocks


def _opened(block: tuple) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    fold, labels, codes, numbers = block
    labels = np.frombuffer(labels, np.int8)
    return (fold, labels.astype(np.float64), np.frombuffer(codes, np.int32).reshape(-1, len(labels)).astype(np.intp),
            np.frombuffer(numbers, np.float64).reshape(-1, len(labels)))


def _add_up(blocks: Blocks) -> None:
    """Fill in ``base`` and ``sums`` of ``blocks``, in one pass over the rows."""
    sizes, folds = blocks.sizes, sorted({fold for fold, _ in blocks.counts})
    base = blocks.base = _opened(blocks.rows.first())[3][:, :1]

    def added(part: Iterable[tuple]) -> Iterator[np.ndarray]:
        total = np.zeros((len(folds), 2, sum(sizes) + len(base)))
        for fold, _, codes, numbers in map(_opened, part):
            counts, numbers = [np.bincount(code, minlength=size) for code, size in zip(codes, sizes)], numbers - base
            total[folds.index(fold)] += [np.concatenate([*counts, x.sum(axis=1)]) for x in (numbers, numbers ** 2)]
        yield total

    blocks.sums = dict(zip(folds, blocks.rows.mapPartitions(added).reduce(np.add)))


def _rows(blocks: Blocks, without: tuple[int, ...], label: int) -> int:
    return sum(n for (fold, side), n in blocks.counts.items() if side == label and fold not in without)


def scaling(blocks: Blocks, without: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, list[list[int]]]:
    """Deviation and mean of each slot on all folds but ``without``, and each category's codes in index order.

    They are those of ``features.fit_features``: the sample standard deviation, and 0 for a slot
    that does not vary, a value not seen and the rarest value of each category.
    """
    total, squares = sum(sums * (fold not in without) for fold, sums in blocks.sums.items())
    rows = _rows(blocks, without, 0) + _rows(blocks, without, 1)
    spread = np.sqrt(np.maximum(squares - total ** 2 / max(1, rows), 0) / max(1, rows - 1))
    at, orders = 0, []
    for values in blocks.values:
        counts = total[at:at + len(values)]
        orders.append(sorted(np.flatnonzero(counts).tolist(), key=lambda i: (-counts[i], values[i].encode("utf-16-be"))))
        spread[[at + i for i in orders[-1][-1:]]] = 0
        at += len(values)
    centre = total / max(1, rows)
    centre[at:] += blocks.base[:, 0]
    return spread, centre, orders


def _margins(weights: np.ndarray, codes: np.ndarray, numbers: np.ndarray, sizes: list[int]) -> np.ndarray:
    """Margin of each row under each model; a row of ``weights`` has a model's slots, then its intercept."""
    at = sum(sizes)
    margins = weights[:, at:-1] @ numbers
    margins += weights[:, -1:]
    for code, size in zip(codes[::-1], sizes[::-1]):
        at -= size
        margins += weights[:, at:at + size].take(code, axis=1, mode="clip")
    return margins


def _hinge(margins: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sign = 2 * labels - 1
    slack = 1 - sign * margins
    wrong = slack > 0
    return np.einsum("ij,ij->i", slack, wrong), wrong * -sign


def _log_loss(margins: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    small = np.exp(-np.abs(margins))
    losses = np.maximum(margins, 0).sum(axis=1) - margins @ labels + np.log1p(small).sum(axis=1)
    chances = np.maximum(small, margins > 0)  # 1 above a margin of 0, without a branch per row
    small += 1
    chances /= small
    chances -= labels
    return losses, chances


LOSSES = {"lr": _log_loss, "svm": _hinge}


def _sums(blocks: Blocks, fits: list[Fit], weights: np.ndarray) -> np.ndarray:
    """Per fit: its slope in each slot and the intercept, and its loss, summed over its rows."""
    sizes = blocks.sizes
    kinds, without = [fit.kind for fit in fits], [fit.without for fit in fits]

    def added(part: Iterable[tuple]) -> Iterator[np.ndarray]:
        total = np.zeros((len(weights), weights.shape[1] + 1))
        for fold, labels, codes, numbers in map(_opened, part):
            for kind, loss in LOSSES.items():
                chosen = [i for i, left_out in enumerate(without) if kinds[i] == kind and fold not in left_out]
                if chosen:
                    losses, pulls = loss(_margins(weights[chosen], codes, numbers, sizes), labels)
                    slopes = [np.stack([np.bincount(code, pull, size) for pull in pulls]) for code, size in zip(codes, sizes)]
                    total[chosen] += np.column_stack([*slopes, pulls @ numbers.T, pulls.sum(axis=1), losses])
        yield total

    return blocks.rows.mapPartitions(added).reduce(np.add)


class _NoStep(Exception):
    """No step along the direction lowers the objective enough."""


def _direction(slope: np.ndarray, past: deque) -> np.ndarray:
    """Downhill direction of the limited-memory BFGS method, from the latest steps and changes of slope."""
    out, shares = slope.copy(), []
    for step, change in reversed(past):
        shares.append(step @ out / (step @ change))
        out -= shares[-1] * change
    if past:
        step, change = past[-1]
        if not step @ change > 0:
            raise _NoStep
        out *= step @ change / (change @ change)
    for (step, change), share in zip(past, reversed(shares)):
        out += (share - change @ out / (step @ change)) * step
    return -out


def _halving(at, value: float, fall: float, length: float, shrink: float, shrunk: bool):
    """Length of a step that meets the strong Wolfe conditions, by shrinking and growing it.

    A length that is not ``shrunk`` beforehand is first judged by its slope alone.
    """
    length *= shrink if shrunk else 1.0
    for tries in range(20):
        new, slope = yield from at(length)
        if (tries or shrunk) and new > value + 1e-4 * length * fall:
            length *= shrink
        elif slope < 0.9 * fall:
            length *= 2.1
        elif slope > -0.9 * fall:
            length *= shrink
        else:
            return length
        if not 1e-10 <= length <= 1e10:
            break
    raise _NoStep


def _bracketing(at, value: float, fall: float, length: float):
    """Length of a step that meets the strong Wolfe conditions, by cubic interpolation in a bracket."""
    low, high = (0.0, value, fall), None
    for tries in range(20):
        new, slope = yield from at(length)
        here = (length, new, slope)
        if not math.isfinite(new):
            length /= 2
            continue
        if new > value + 1e-4 * length * fall or (new >= low[1] and (tries or high)):
            high = here
        elif abs(slope) <= 0.9 * abs(fall):
            return length
        else:
            if high is None and slope >= 0 or high is not None and slope * (high[0] - low[0]) >= 0:
                high = low
            low = here
        if high is None:
            length *= 1.5
            continue
        (a, fa, da), (b, fb, db) = sorted((low, high))
        mid = da + db - 3 * (fa - fb) / (a - b)
        root = math.sqrt(max(0.0, mid * mid - da * db))
        length = b - (b - a) * (db + root - mid) / (db - da + 2 * root)
        length = min(max(length, a + 0.1 * (b - a)), a + 0.9 * (b - a))
    raise _NoStep


def minimise(start: np.ndarray, l1: np.ndarray, stops: list[int], tol: float, smooth: bool,
             found: dict[int, np.ndarray]) -> Generator[np.ndarray, tuple[float, np.ndarray], None]:
    """Lower an objective plus ``l1`` times the sizes of the point's components.

    Yields the points at which it needs the objective and its slope, and puts the point reached
    after each number of steps in ``stops`` into ``found``; after convergence it stays. A ``smooth``
    objective without ``l1`` takes plain limited-memory BFGS steps, others orthant-wise ones.
    """
    def full(x, value, slope):
        """Value and steepest slope with the l1 part."""
        edge = np.sign(slope) * np.maximum(np.abs(slope) - l1, 0)
        return value + l1 @ np.abs(x), np.where(x == 0, edge, slope + np.sign(x) * l1)

    def moved(length):
        new = x + length * way
        return new if smooth else np.where(np.sign(new) == side, new, 0.0)

    def at(length):
        nonlocal last
        new = moved(length)
        last = (new, *(yield new))
        value, slope = full(*last)
        return value, slope @ way

    x, past, failed, last = start, deque(maxlen=MEMORY), False, None
    value, slope = yield x
    total, lean = full(x, value, slope)
    first, values, steps = total, deque([math.inf], maxlen=20), 0
    while steps < max(stops):
        try:
            way = _direction(lean, past)
            if smooth:
                length = yield from _bracketing(at, total, lean @ way, 1.0 if steps else 1 / np.linalg.norm(way))
            else:
                way = np.where(way * lean < 0, way, 0.0)
                side = np.where(x != 0, np.sign(x), np.sign(-lean))
                length, shrink = (1.0, 0.5) if steps else (0.5 / np.linalg.norm(slope), 0.1)
                shrunk = l1 @ np.abs(x) <= -1e-4 * length * (lean @ way)
                length = yield from _halving(at, total, lean @ way, length, shrink, shrunk)
        except _NoStep:
            if failed:
                break
            failed = True
            past.clear()
            continue
        failed = False
        new, value, new_slope = last
        past.append((new - x, new_slope - slope))
        x, slope = new, new_slope
        total, lean = full(x, value, slope)
        values.append(value)
        steps += 1
        if steps in stops:
            found[steps] = x
        if abs(total - max(values)) <= tol * first or np.linalg.norm(lean) <= max(tol * total, 1e-8):
            break
    found |= {stop: x for stop in stops if stop not in found}


class SideBySide:
    """Fits that take their steps in shared passes over the blocks."""

    def __init__(self, blocks: Blocks, fits: list[Fit]) -> None:
        self.blocks, self.fits = blocks, fits
        scaled = {without: scaling(blocks, without)[:2] for without in {fit.without for fit in fits}}
        spreads, self.centres = zip(*(scaled[fit.without] for fit in fits))
        self.scales = [np.divide(1, spread, out=np.zeros(len(spread)), where=spread > 0) for spread in spreads]
        self.rows, self.ways = [], []
        self.points: list[dict[int, np.ndarray]] = [{} for _ in fits]  # reached so far, by steps
        for fit, points in zip(fits, self.points):
            late, on_time = (_rows(blocks, fit.without, side) for side in (1, 0))
            start = np.zeros(len(self.scales[0]) + 1)
            if fit.kind == "lr" and late and on_time:
                start[-1] = math.log(late / on_time)
            l1 = np.append(np.full(len(start) - 1, fit.l1), 0.0)
            self.rows.append(late + on_time)
            self.ways.append(minimise(start, l1, fit.stops, fit.tol, fit.kind == "lr" and not fit.l1, points))
        self.asked = {i: next(way) for i, way in enumerate(self.ways)}

    def _unscaled(self, i: int, point: np.ndarray) -> np.ndarray:
        weights = point[:-1] * self.scales[i]
        return np.append(weights, point[-1] - weights @ self.centres[i])

    def run(self, needed: dict[int, int], along: Iterable[int] = ()) -> None:
        """Go on until each fit in ``needed`` has taken so many steps; those ``along`` move with them meanwhile."""
        along = set(along)
        while behind := {i for i, steps in needed.items() if steps not in self.points[i]}:
            live = [i for i in self.asked if i in behind | along]
            sums = _sums(self.blocks, [self.fits[i] for i in live], np.stack([self._unscaled(i, self.asked[i]) for i in live]))
            for i, (*slopes, pull, loss) in zip(live, sums):
                weights, l2, rows = self.asked[i][:-1], self.fits[i].l2, self.rows[i]
                slope = self.scales[i] * (np.array(slopes) - self.centres[i] * pull) / rows + l2 * weights
                try:
                    self.asked[i] = self.ways[i].send((loss / rows + l2 / 2 * weights @ weights, np.append(slope, pull / rows)))
                except StopIteration:
                    del self.asked[i]

    def weights(self, i: int, steps: int) -> np.ndarray:
        """Weight of each category value and number, then the intercept, on unscaled features."""
        return self._unscaled(i, self.points[i][steps])


def fit_all(blocks: Blocks, fits: list[Fit]) -> list[dict[int, np.ndarray]]:
    """Per fit and stop: the weights of ``SideBySide.weights``."""
    models = SideBySide(blocks, fits)
    models.run({i: max(fit.stops) for i, fit in enumerate(fits)})
    return [{stop: models.weights(i, stop) for stop in fit.stops} for i, fit in enumerate(fits)]


def as_fitted(spark: SparkSession, blocks: Blocks, fit: Fit, weights: np.ndarray, estimator) -> models.FittedModel:
    """``weights`` reached by ``fit`` as the MLlib model that ``estimator`` would give, with its feature stages.

    MLlib has no public way to state a model by its coefficients, so the constructor that its
    own reader calls is used.
    """
    spread, _, orders = scaling(blocks, fit.without)
    starts = np.cumsum([0, *blocks.sizes])
    slots = [start + i for start, order in zip(starts, orders) for i in order[:-1]] + list(range(starts[-1], len(spread)))
    features = known_features(spark, [[values[i] for i in order] for values, order in zip(blocks.values, orders)], spread[slots])
    coefficients, intercept = weights[slots] * spread[slots], float(weights[-1])
    late, on_time = (_rows(blocks, fit.without, side) for side in (1, 0))
    if fit.kind == "lr" and not (late and on_time):  # one label is certain
        coefficients, intercept = np.zeros(len(slots)), math.inf if late else -math.inf
    made, name = {"lr": (LogisticRegressionModel, "LogisticRegressionModel"), "svm": (LinearSVCModel, "LinearSVCModel")}[fit.kind]
    model = made._create_from_java_class(f"org.apache.spark.ml.classification.{name}", estimator.uid,
                                         Vectors.dense(coefficients), intercept)
    return models.FittedModel(fit.kind, features, estimator._copyValues(model))


def _counted(scores: np.ndarray, late: np.ndarray, on_time: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct scores in order, with their late and on-time rows."""
    order = np.argsort(scores)
    scores = scores[order]
    first = np.flatnonzero(np.append(True, scores[1:] != scores[:-1]))
    return scores[first], np.add.reduceat(late[order], first), np.add.reduceat(on_time[order], first)


def held_out_aucs(blocks: Blocks, models: list[tuple[str, int, np.ndarray]]) -> list[float | None]:
    """Exact AUC of each model (kind, fold, weights) on the rows of its fold; null if a label is absent.

    Scores are dealt to tasks by model and range, counted per distinct score on both sides, so
    that neither a large fold nor a score that all rows share fills a task.
    """
    sizes = blocks.sizes
    largest = max(sum(n for (fold, _), n in blocks.counts.items() if fold == f) for f, _ in blocks.counts)
    ranges = math.ceil(largest / SCORES_PER_RANGE)

    def scored(part: Iterable[tuple]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for fold, labels, codes, numbers in map(_opened, part):
            chosen = [i for i, model in enumerate(models) if model[1] == fold]
            if chosen:
                margins = _margins(np.stack([models[i][2] for i in chosen]), codes, numbers, sizes)
                for i, scores in zip(chosen, margins):
                    yield i, 1 / (1 + np.exp(-scores)) if models[i][0] == "lr" else scores, labels

    def some_cuts(part: Iterable[tuple]) -> Iterator[tuple[int, np.ndarray]]:
        """Where the first block of each fold would be cut; this decides only how even the ranges are."""
        firsts = {}
        for block in part:
            firsts.setdefault(block[0], block)
            if len(firsts) == len({model[1] for model in models}):
                break
        for i, scores, _ in scored(firsts.values()):
            yield i, np.quantile(scores, np.arange(1, ranges) / ranges)

    cuts = {i: np.empty(0) for i in range(len(models))}
    if ranges > 1:
        found: dict[int, list] = {}
        for i, at in blocks.rows.mapPartitions(some_cuts).collect():
            found.setdefault(i, []).append(at)
        cuts |= {i: np.sort(np.median(at, axis=0)) for i, at in found.items()}

    def dealt(part: Iterable[tuple]) -> Iterator[tuple[int, tuple]]:
        held: dict[int, list] = {}
        for i, scores, labels in scored(part):
            held.setdefault(i, []).append((scores, labels, 1 - labels))
        for i in list(held):
            counts = _counted(*map(np.concatenate, zip(*held.pop(i))))
            bounds = [0, *np.searchsorted(counts[0], cuts[i]), len(counts[0])]
            for r, (low, high) in enumerate(zip(bounds, bounds[1:])):
                if low < high:
                    yield i * ranges + r, tuple(c[low:high] for c in counts)

    def ranked(part: Iterable[tuple[int, tuple]]) -> Iterator[tuple[int, float, float, float]]:
        held: dict[int, list] = {}
        for key, counts in part:
            held.setdefault(key, []).append(counts)
        for key, counts in held.items():
            _, late, on_time = _counted(*map(np.concatenate, zip(*counts)))
            yield key, float(late @ (np.cumsum(on_time) - on_time / 2)), float(late.sum()), float(on_time.sum())

    right, late, on_time = (np.zeros(len(models)) for _ in range(3))
    keys = len(models) * ranges
    for key, pairs, more_late, more_on_time in sorted(blocks.rows.mapPartitions(dealt).partitionBy(keys, int).mapPartitions(ranked).collect()):
        i = key // ranges
        right[i] += pairs + more_late * on_time[i]
        late[i] += more_late
        on_time[i] += more_on_time
    return [float(r / (p * n)) if p and n else None for r, p, n in zip(right, late, on_time)]
