"""Cleaning, labelling and splitting landed flights for modelling.

The modelling jobs keep nineteen analysis columns, turn the arrival-delay flag
into a 0/1 label (a null flag gives 0, before any cleaning, so it never causes a
drop), then drop every row with a null in any other kept column. Cancelled and
diverted flights lack delay and time fields and so fall out here. Repeated rows
stay: they are real deliveries.

The train/test split and the cross-validation folds are hash buckets of the
row's identity (source file and line), so they do not depend on partitioning,
order or run, and copies of a row always share a side and a fold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions.columns import ROW_ID, hash_bucket, label

# The nineteen columns the delay analysis uses, in this order.
ANALYSIS_COLUMNS = [
    "flight_date", "airline", "crs_dep_time", "dep_delay_minutes", "month", "day_of_week",
    "origin_state", "dest_state", "air_time", "distance", "taxi_out", "taxi_in",
    "crs_arr_time", "arr_delay_minutes", "departure_delay_groups", "arrival_delay_groups",
    "cancelled", "diverted", "arr_del15",
]

# The eleven columns carried into modelling. arr_delay_minutes decides the label
# and is carried for inspection only; no feature may use it.
MODEL_COLUMNS = [
    "airline", "crs_dep_time", "dep_delay_minutes", "month", "day_of_week", "distance",
    "crs_arr_time", "arr_delay_minutes", "label", "origin_state", "dest_state",
]

CATEGORICAL = ["airline", "origin_state", "dest_state"]
NUMERIC = ["crs_dep_time", "dep_delay_minutes", "month", "day_of_week", "distance", "crs_arr_time"]

TRAIN_PERCENT = 80
NUM_FOLDS = 3


def select_analysis(records: DataFrame) -> DataFrame:
    """The nineteen analysis columns, values as stored, every row kept."""
    return records.select(*ANALYSIS_COLUMNS)


def derive_label(records: DataFrame) -> DataFrame:
    """Row identity and the 0/1 label for every delivered row (never null)."""
    return records.select(*ROW_ID, label().alias("label"))


def prepare(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Prepared rows: analysis columns, label in place of arr_del15, complete rows only.

    The null check is written as a conjunction of ``isNotNull`` so Parquet sees
    pushed filters (``na.drop`` would plan as an opaque predicate). ``keep`` adds
    columns carried alongside (by default the row identity).
    """
    keep = list(ROW_ID if keep is None else keep)
    checked = [c for c in ANALYSIS_COLUMNS if c != "arr_del15"]
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in checked])
    cols = [c for c in ANALYSIS_COLUMNS if c != "arr_del15"]
    return records.where(complete).select(*keep, *cols, label().alias("label"))


def drop_incomplete(records: DataFrame) -> DataFrame:
    """Prepared rows without the row identity: the 18 checked columns and label."""
    return prepare(records, keep=[])


def model_columns(prepared: DataFrame, keep: list[str] | None = None) -> DataFrame:
    keep = list(keep or [])
    return prepared.select(*keep, *MODEL_COLUMNS)


def class_balance(prepared: DataFrame) -> DataFrame:
    """Prepared rows per label value."""
    return prepared.groupBy("label").agg(F.count(F.lit(1)).alias("rows")).orderBy("label")


def split_bucket(identity: list[str] = ROW_ID):
    """Bucket 0-99 of the row identity; below TRAIN_PERCENT is training."""
    return hash_bucket(identity, 1, 100)


def fold_of(identity: list[str] = ROW_ID):
    """Fold 0..NUM_FOLDS-1 from other digits of the same digest as the split."""
    return hash_bucket(identity, 8, NUM_FOLDS)


def with_split(prepared: DataFrame) -> DataFrame:
    return prepared.withColumn("is_train", split_bucket() < F.lit(TRAIN_PERCENT))


def train_rows(prepared: DataFrame) -> DataFrame:
    return prepared.where(split_bucket() < F.lit(TRAIN_PERCENT))


def test_rows(prepared: DataFrame) -> DataFrame:
    return prepared.where(split_bucket() >= F.lit(TRAIN_PERCENT))


def train_test_split(prepared: DataFrame) -> DataFrame:
    """One row per prepared row with its side (is_train)."""
    return with_split(prepared).select(*ROW_ID, "label", "is_train")


def split_counts(prepared: DataFrame) -> DataFrame:
    side = F.when(split_bucket() < F.lit(TRAIN_PERCENT), F.lit("train")).otherwise(F.lit("test"))
    return (prepared.groupBy(side.alias("side"), F.col("label"))
            .agg(F.count(F.lit(1)).alias("rows")))


def with_fold(train: DataFrame) -> DataFrame:
    return train.withColumn("fold", fold_of())


def with_side_and_fold(prepared: DataFrame, identity: list[str] = ROW_ID) -> DataFrame:
    """Prepared rows with their side ('train' or 'test') and fold, from one digest.

    Rows equal in the columns of ``identity`` share both.
    """
    side = F.when(split_bucket(identity) < F.lit(TRAIN_PERCENT), F.lit("train")).otherwise(F.lit("test"))
    return prepared.withColumn("side", side).withColumn("fold", fold_of(identity))


def fold_assign(prepared: DataFrame) -> DataFrame:
    """Each training row with its cross-validation fold."""
    return with_fold(train_rows(prepared)).select(*ROW_ID, "label", "fold")


def fold_counts(prepared: DataFrame) -> DataFrame:
    return (train_rows(prepared).groupBy(fold_of().alias("fold"), F.col("label"))
            .agg(F.count(F.lit(1)).alias("rows")))


def incomplete_causes(records: DataFrame) -> DataFrame:
    """Rows that nulls cost the models, per checked column: rows with a null in it, and rows
    where it is the only null, which would stay without the check. One pass over the table.
    """
    checked = [c for c in ANALYSIS_COLUMNS if c != "arr_del15"]
    missing = sum(F.col(c).isNull().cast("int") for c in checked)
    rows = records.select(*checked).withColumn("_missing", missing)
    counts = rows.agg(*[F.struct(F.count_if(F.col(c).isNull()).alias("null_rows"),
                                 F.count_if(F.col(c).isNull() & (F.col("_missing") == 1)).alias("only_cause_rows")
                                 ).alias(c) for c in checked])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(c in CATEGORICAL + NUMERIC).alias("is_feature"),
                 F.col(c)["null_rows"].alias("null_rows"), F.col(c)["only_cause_rows"].alias("only_cause_rows"))
        for c in checked])))


# DuckDB statements of what the preparation queries return (view flight_records).
_CHECKED = [c for c in ANALYSIS_COLUMNS if c != "arr_del15"]
LABEL_SQL = "CAST(CASE WHEN arr_del15 >= 1 THEN 1 ELSE 0 END AS INTEGER)"
SPLIT_BUCKET_SQL = ("CAST(('0x' || substr(md5(source_file || '-' || CAST(source_line AS VARCHAR)),"
                    " 1, 7)) AS BIGINT) % 100")
FOLD_SQL = ("CAST(CAST(('0x' || substr(md5(source_file || '-' || CAST(source_line AS VARCHAR)),"
            " 8, 7)) AS BIGINT) % 3 AS INTEGER)")

SELECT_ANALYSIS_SQL = f"SELECT {', '.join(ANALYSIS_COLUMNS)} FROM flight_records"

DERIVE_LABEL_SQL = f"SELECT source_file, source_line, {LABEL_SQL} AS label FROM flight_records"

PREPARED_SQL = f"""
SELECT source_file, source_line, {', '.join(_CHECKED)}, {LABEL_SQL} AS label
FROM flight_records
WHERE {' AND '.join(f'{c} IS NOT NULL' for c in _CHECKED)}
"""

DROP_INCOMPLETE_SQL = f"SELECT {', '.join(_CHECKED)}, label FROM ({PREPARED_SQL})"

MODEL_COLUMNS_SQL = f"SELECT {', '.join(MODEL_COLUMNS)} FROM ({PREPARED_SQL})"

CLASS_BALANCE_SQL = f"SELECT label, count(*) AS rows FROM ({PREPARED_SQL}) GROUP BY label ORDER BY label"

TRAIN_TEST_SPLIT_SQL = f"""
SELECT source_file, source_line, label, {SPLIT_BUCKET_SQL} < 80 AS is_train FROM ({PREPARED_SQL})
"""

SPLIT_COUNTS_SQL = f"""
SELECT CASE WHEN is_train THEN 'train' ELSE 'test' END AS side, label, count(*) AS rows
FROM ({TRAIN_TEST_SPLIT_SQL}) GROUP BY 1, 2
"""

FOLD_ASSIGN_SQL = f"""
SELECT source_file, source_line, label, {FOLD_SQL} AS fold
FROM ({PREPARED_SQL}) WHERE {SPLIT_BUCKET_SQL} < 80
"""

FOLD_COUNTS_SQL = f"SELECT fold, label, count(*) AS rows FROM ({FOLD_ASSIGN_SQL}) GROUP BY 1, 2"
