"""Feature vectors for the delay models.

Three categorical columns (airline, origin_state, dest_state, text as stored)
are indexed by frequency, most frequent first, ties by value in binary string
order, and one-hot encoded with the last index (the rarest value) dropped. A
value not seen when fitting encodes like the rarest value: no slot. The nine
inputs are assembled in order (the three one-hot blocks, then crs_dep_time,
dep_delay_minutes, month, day_of_week, distance, crs_arr_time) and each slot is
divided by its sample standard deviation without centring (0 where it is 0).

Fitting reads the data twice: one job counts the categories (distinct values per
column, small), whose number sizes the encoder; one computes the per-slot moments. Everything else is a map.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import (OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer,
                                StringIndexerModel, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylag.operators.prepare import CATEGORICAL, NUMERIC

ASSEMBLED = "assembled_features"
FEATURES = "features"


@dataclass
class FeatureModel:
    """A fitted feature pipeline and the name of each vector slot."""
    pipeline: PipelineModel
    slot_names: list[str]

    def transform(self, df: DataFrame) -> DataFrame:
        return self.pipeline.transform(df)


def _idx(c: str) -> str:
    return f"{c}_index"


def _vec(c: str) -> str:
    return f"{c}_vec"


def _raw(categorical: list[str]) -> list[str]:
    return [f"{c}_raw_index" for c in categorical]


def fit_index(train: DataFrame, categorical: list[str]) -> StringIndexerModel:
    return StringIndexer(inputCols=categorical, outputCols=_raw(categorical),
                         stringOrderType="frequencyDesc", handleInvalid="keep").fit(train)


def fit_features(train: DataFrame, categorical: list[str] | None = None,
                 numeric: list[str] | None = None, scale: bool = True) -> FeatureModel:
    """Fit indexing, one-hot, assembly and scaling on ``train``.

    StringIndexer runs with handleInvalid='keep' (an unseen value gets index k);
    the index is then clipped to k-1, so unseen values share the rarest value's
    index, which the one-hot encoder (dropLast) gives no slot.
    """
    categorical = list(CATEGORICAL if categorical is None else categorical)
    numeric = list(NUMERIC if numeric is None else numeric)
    indexers = [fit_index(train, categorical)] if categorical else []
    labels = [values for indexer in indexers for values in indexer.labelsArray]
    stages, names = _assembly(train.sparkSession, indexers, labels, categorical, numeric)
    if scale:
        assembled = PipelineModel(stages=list(stages)).transform(train)
        stages.append(_scaler().fit(assembled))
    else:
        stages.append(SQLTransformer(statement=f"SELECT *, {ASSEMBLED} AS {FEATURES} FROM __THIS__"))
    return FeatureModel(PipelineModel(stages=stages), names)


def known_features(spark: SparkSession, labels: list[list[str]], spread: np.ndarray) -> FeatureModel:
    """The model of ``fit_features``, from each category's values in index order and each slot's deviation."""
    indexers = [StringIndexerModel.from_labels(*column, "keep") for column in zip(labels, CATEGORICAL, _raw(CATEGORICAL))]
    stages, names = _assembly(spark, indexers, labels, CATEGORICAL, NUMERIC)
    # The scaler learns only the deviations, and two rows can have them.
    ends = [(Vectors.dense(side * spread / np.sqrt(2)),) for side in (-1, 1)]
    return FeatureModel(PipelineModel(stages=[*stages, _scaler().fit(spark.createDataFrame(ends, [ASSEMBLED]))]), names)


def _assembly(spark: SparkSession, indexers: list[StringIndexerModel], labels: list[list[str]], categorical: list[str],
              numeric: list[str]) -> tuple[list, list[str]]:
    """The stages from ``indexers`` up to the assembled vector, and the name of each of its slots."""
    stages = []
    names: list[str] = []
    vec_cols: list[str] = []
    if categorical:
        clip = ", ".join(f"least({r}, {float(max(len(lab) - 1, 0))}) AS {_idx(c)}"
                         for c, r, lab in zip(categorical, _raw(categorical), labels))
        clipper = SQLTransformer(statement=f"SELECT *, {clip} FROM __THIS__")
        # The encoder learns only how many indexes there are, which the labels tell.
        highest = spark.range(1).select(
            *[F.lit(float(max(len(lab) - 1, 0))).alias(_idx(c)) for c, lab in zip(categorical, labels)])
        encoder = OneHotEncoder(inputCols=[_idx(c) for c in categorical],
                                outputCols=[_vec(c) for c in categorical],
                                dropLast=True).fit(highest)
        stages += [*indexers, clipper, encoder]
        for c, lab in zip(categorical, labels):
            names += [f"{c}={v}" for v in lab[:-1]]
            vec_cols.append(_vec(c))
    names += numeric
    assembler = VectorAssembler(inputCols=vec_cols + numeric, outputCol=ASSEMBLED,
                                handleInvalid="keep")
    stages.append(assembler)
    return stages, names


def _scaler() -> StandardScaler:
    return StandardScaler(inputCol=ASSEMBLED, outputCol=FEATURES, withStd=True, withMean=False)


def fit_vectors(train: DataFrame) -> tuple[FeatureModel, DataFrame]:
    """The stages of ``fit_features``, and label and assembled vector of each row of ``train``, persisted.

    Rows are encoded once: the scale is learned from the stored vectors, and whoever needs them
    scaled applies the last stage to them.
    """
    model = fit_features(train, scale=False)
    stages = model.pipeline.stages[:-1]
    vectors = PipelineModel(stages=stages).transform(train).select("label", ASSEMBLED).persist(StorageLevel.MEMORY_AND_DISK)
    return FeatureModel(PipelineModel(stages=[*stages, _scaler().fit(vectors)]), model.slot_names), vectors


def category_index(prepared: DataFrame, categorical: list[str] | None = None) -> DataFrame:
    """Frequency index of each categorical value: (column_name, value, rows, index).

    One pass turns each row into its (column, value) pairs; counts are partial
    before the shuffle. The ranking window is per column over distinct values,
    so its size is the category cardinality, not the row count.
    """
    categorical = list(CATEGORICAL if categorical is None else categorical)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in categorical])
    counts = (prepared.select(F.inline(pairs))
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    w = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("value").asc())
    return counts.withColumn("index", (F.row_number().over(w) - 1).cast("int"))


def one_hot_long(prepared: DataFrame, categorical: list[str] | None = None) -> DataFrame:
    """Long form of the one-hot encoding: one row per (row, column) with a slot.

    The value with the last index (rarest) has no slot and gives no row. The fitted
    indexer looks values up inside each row's task, so a value that many rows share
    is never shuffled.
    """
    categorical = list(CATEGORICAL if categorical is None else categorical)
    indexer = fit_index(prepared, categorical)
    slots = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(raw).cast("int").alias("slot"),
                               F.lit(len(values) - 1).alias("rarest"))
                      for c, raw, values in zip(categorical, indexer.getOutputCols(), indexer.labelsArray)])
    return (indexer.transform(prepared).select("source_file", "source_line", F.inline(slots))
            .where(F.col("slot") < F.col("rarest")).drop("rarest"))


def _slot_sums(vectors: DataFrame, col: str, n_slots: int) -> DataFrame:
    """Per slot of the vectors: the exact sum and the count of non-zero entries.

    Only the entries that a vector stores are exploded to (slot, value) pairs, inside the
    scan's stage; zeros add to neither figure. The aggregate is then a plain ``sum``/``count``
    keyed by slot, partial in each task, so the shuffle carries at most one row per slot per
    task and sums of whole numbers stay exact. Slots that are zero everywhere come from the
    slot list (``spark.range`` of the vector size) with total 0.
    """
    spark = vectors.sparkSession
    stored = F.unwrap_udt(col)
    dense = F.transform(stored["values"], lambda x, slot: F.struct(slot.alias("indices"), x.alias("values")))
    entries = F.coalesce(F.arrays_zip(stored["indices"], stored["values"]), dense)
    pairs = vectors.select(F.inline(entries).alias("slot", "x")).where(F.col("x") != 0)
    sums = pairs.groupBy("slot").agg(F.sum("x").alias("total"),
                                     F.count(F.lit(1)).alias("nonzero"))
    every = spark.range(n_slots).select(F.col("id").cast("int").alias("slot"))
    return (every.join(sums, "slot", "left")
            .select("slot", F.coalesce(F.col("total"), F.lit(0.0)).alias("total"),
                    F.coalesce(F.col("nonzero"), F.lit(0)).alias("nonzero")))


def assembled_stats(model: FeatureModel, prepared: DataFrame) -> DataFrame:
    """Per slot of the assembled vector: feature name, total and count of non-zeros."""
    names = model.slot_names
    sums = _slot_sums(model.transform(prepared).select(ASSEMBLED), ASSEMBLED, len(names))
    named = F.array(*[F.lit(n) for n in names])
    return sums.select(F.col("slot").cast("int"), named[F.col("slot")].alias("feature"),
                       F.col("total").cast("double"), F.col("nonzero").cast("bigint"))


def scaled_stats(model: FeatureModel, prepared: DataFrame) -> DataFrame:
    """Per slot: the sample standard deviation used for scaling and the sum of scaled values."""
    scaler = model.pipeline.stages[-1]
    std = [float(x) for x in scaler.std.toArray()]
    sums = _slot_sums(model.transform(prepared).select(FEATURES), FEATURES, len(std))
    stds = F.array(*[F.lit(x) for x in std])
    return sums.select(F.col("slot").cast("int"), stds[F.col("slot")].alias("stddev"),
                       F.col("total").cast("double").alias("scaled_total"))


# DuckDB statements of the index and one-hot tables (view flight_records).
def _pairs_sql(with_row: bool) -> str:
    from skylag.operators.prepare import PREPARED_SQL
    row = "source_file, source_line, " if with_row else ""
    return " UNION ALL ".join(
        f"SELECT {row}'{c}' AS column_name, {c} AS value FROM ({PREPARED_SQL})" for c in CATEGORICAL)


STRING_INDEX_SQL = f"""
SELECT column_name, value, count(*) AS rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1 AS INTEGER)
         AS index
FROM ({_pairs_sql(False)}) GROUP BY column_name, value
"""

ONE_HOT_SQL = f"""
WITH idx AS ({STRING_INDEX_SQL}),
     k AS (SELECT column_name, count(*) AS k FROM idx GROUP BY column_name)
SELECT p.source_file, p.source_line, p.column_name, idx.index AS slot
FROM ({_pairs_sql(True)}) p
JOIN idx ON p.column_name = idx.column_name AND p.value = idx.value
JOIN k ON k.column_name = idx.column_name
WHERE idx.index < k.k - 1
"""


def _slots_sql() -> str:
    from skylag.operators.prepare import PREPARED_SQL
    order = " ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(CATEGORICAL))
    numeric = " UNION ALL ".join(
        f"SELECT (SELECT n FROM width) + {i} AS slot, '{c}' AS feature, "
        f"CAST(sum({c}) AS DOUBLE) AS total, count(*) FILTER (WHERE {c} != 0) AS nonzero, "
        f"stddev_samp({c}) AS stddev FROM p" for i, c in enumerate(NUMERIC))
    return f"""
WITH p AS ({PREPARED_SQL}),
idx AS ({STRING_INDEX_SQL}),
k AS (SELECT column_name, count(*) AS k FROM idx GROUP BY column_name),
off AS (SELECT column_name, k,
               coalesce(sum(k - 1) OVER (ORDER BY CASE column_name {order} END
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
        FROM k),
width AS (SELECT CAST(sum(k - 1) AS INTEGER) AS n FROM k),
total_rows AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM p),
onehot AS (
  SELECT CAST(off.off + idx.index AS INTEGER) AS slot, idx.column_name || '=' || idx.value AS feature,
         CAST(idx.rows AS DOUBLE) AS total, idx.rows AS nonzero,
         sqrt((idx.rows - idx.rows * idx.rows / (SELECT n FROM total_rows))
              / ((SELECT n FROM total_rows) - 1)) AS stddev
  FROM idx JOIN off ON idx.column_name = off.column_name
  WHERE idx.index < off.k - 1),
slots AS (SELECT * FROM onehot UNION ALL {numeric})
"""


# Per-slot totals of the assembled vector, and the scale of each slot.
ASSEMBLED_STATS_SQL = _slots_sql() + """
SELECT CAST(slot AS INTEGER) AS slot, feature, total, nonzero FROM slots ORDER BY slot
"""

SCALED_STATS_SQL = _slots_sql() + """
SELECT CAST(slot AS INTEGER) AS slot, stddev,
       CASE WHEN stddev > 0 THEN total / stddev ELSE 0.0 END AS scaled_total
FROM slots ORDER BY slot
"""
