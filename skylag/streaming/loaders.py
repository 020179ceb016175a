"""Structured Streaming jobs over landed files.

Each job reads a folder of Parquet files as a stream (every new file is new
input), keeps its progress in a checkpoint folder, and runs with an
``availableNow`` trigger: it processes what has landed, in as many micro-batches
as ``max_files_per_trigger`` allows, and stops. Run again later with the same
checkpoint, it resumes with the files that landed since; a stop at any point and
a restart give the same final table as one run.

- ``late_by_month_stream``: running late-flight counts per month of flight date.
  Late files count whenever they arrive (no watermark; the state is one row per
  month, so it stays small).
- ``records_stream_load``: append delivered rows to a table, dropping a row that
  is a copy of one already loaded, however late it comes. The state holds one
  key (source file, line) per loaded row; sessions of ``build_session`` keep it on
  disk, in the RocksDB state store.
- ``feed_stream_ingest``: parse delivered CSV line files into typed rows and
  quarantined lines; each file's partition is overwritten, so replays add nothing.
- ``delay_ranges_stream``: arrival delays that half, 80 and 95 percent of a route's flights
  do not exceed. The state is one sketch of bounded size per route.
- ``updates_stream_merge``: fold carrier corrections into a flight table.
- ``requests_stream_scoring``: score flight requests with a saved model.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skylag.functions.columns import FLIGHT_KEY, ROW_ID, is_late, month_of
from skylag.operators import records as rec
from skylag.sources import feed


def _source(spark: SparkSession, path: str, schema: StructType,
            max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def late_by_month_stream(spark: SparkSession, source_path: str, schema: StructType,
                         result_path: str, checkpoint_path: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Keep ``result_path`` equal to late flights per month of all rows landed so far."""
    rows = _source(spark, source_path, schema, max_files_per_trigger)
    counts = (rows.where(is_late() & F.col("flight_date").isNotNull())
              .groupBy(month_of("flight_date").alias("month"))
              .agg(F.count(F.lit(1)).alias("late_flights")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over the whole (12-row) table each batch.
        batch.coalesce(1).write.mode("overwrite").parquet(result_path)

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", checkpoint_path))


def records_stream_load(spark: SparkSession, source_path: str, schema: StructType,
                        table_path: str, checkpoint_path: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Append landed rows to ``table_path`` with exact repeats dropped.

    Rows equal in (source_file, source_line) are copies, so that pair is the
    deduplication key. The Parquet sink commits each batch once through its own
    log, so a replayed batch is not written twice.
    """
    rows = _source(spark, source_path, schema, max_files_per_trigger)
    _run(rows.dropDuplicates(ROW_ID).writeStream.format("parquet").outputMode("append")
         .option("path", table_path).option("checkpointLocation", checkpoint_path))


def feed_stream_ingest(spark: SparkSession, source_path: str, rows_path: str,
                       rejects_path: str, checkpoint_path: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Parse landed line files (file_name, line_no, line) into rows and rejects.

    Each landed file holds whole delivered files, so overwriting the partitions
    of the files in a batch makes a replay or a re-delivery add nothing.
    """
    schema = StructType.fromDDL("file_name string, line_no int, line string")
    lines = _source(spark, source_path, schema, max_files_per_trigger)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        feed.ingest_feed(batch, rows_path, rejects_path)

    _run(lines.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint_path))


def read_feed_table(spark: SparkSession, path: str) -> DataFrame:
    """Typed rows written by the feed ingest, columns in file order."""
    return spark.read.parquet(path).select("file_name", "line_no", *feed.FEED_COLUMNS)


def _add_version(rows: DataFrame, table_path: str, part: str, version: str) -> None:
    """Write ``rows`` below ``part`` of a table, then list their version as finished."""
    rows.write.parquet(f"{table_path}/{part}/version={version}")
    (rows.sparkSession.createDataFrame([(version,)], "version string").coalesce(1)
     .write.mode("append").parquet(f"{table_path}/finished"))


DELAY_SHARES = {"p50": 0.5, "p80": 0.8, "p95": 0.95}
SKETCH_SIZE = 1600  # a quantile's rank is then off by about 0.2 percent
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def delay_ranges_stream(spark: SparkSession, source_path: str, schema: StructType, table_path: str,
                        checkpoint_path: str, max_files_per_trigger: int | None = None) -> None:
    """Keep each route's arrival-delay quantiles up to date as delivered rows land.

    Every delivered row with an arrival delay counts. Earlier files are not read again: their
    delays live on in the route's quantile sketch, which grows with the logarithm of its rows.
    Each batch adds new rows for the routes it touched; it counts once its version is listed,
    so a batch cut short and run again leaves no trace. Read with ``read_delay_ranges``.
    """
    rows = _source(spark, source_path, schema, max_files_per_trigger)
    sketches = (rows.where(F.col("arr_delay").isNotNull()).groupBy("origin", "dest")
                .agg(F.count("*").alias("flights"), F.kll_sketch_agg_double("arr_delay", SKETCH_SIZE).alias("sketch")))
    ranges = sketches.select("origin", "dest", "flights", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in DELAY_SHARES.items()])

    def publish(batch: DataFrame, batch_id: int) -> None:
        _add_version(batch, table_path, "ranges", f"{batch_id:010d}-{uuid.uuid4().hex[:8]}")

    _run(ranges.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint_path))


def read_delay_ranges(spark: SparkSession, table_path: str) -> DataFrame:
    """Newest row per route of a table kept by ``delay_ranges_stream``."""
    figures = ["flights", *DELAY_SHARES]
    finished = spark.read.parquet(f"{table_path}/finished")
    return (spark.read.parquet(f"{table_path}/ranges").join(finished, "version", "left_semi").groupBy("origin", "dest")
            .agg(F.max_by(F.struct(*figures), "version").alias("newest")).select("origin", "dest", "newest.*"))


def init_flight_table(current: DataFrame, table_path: str) -> None:
    """Write the starting flight table (one row per flight key) to a new folder.

    Its rows are written once. A change adds only itself, and readers merge the changes in,
    so the cost of a change does not depend on how many flights its months hold. The rows lie
    in buckets of the flight key, so a merge moves the changes and leaves the flights in place.
    There is a bucket for each shuffle partition, which is how ``current_flights`` deals them.
    """
    spark = current.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"flights_{uuid.uuid4().hex}"
    writers = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, "1")  # a task has a single bucket, so it need not sort its rows by bucket
    try:
        (current.repartition(buckets, *FLIGHT_KEY).write.format("parquet").bucketBy(buckets, *FLIGHT_KEY)
         .option("path", f"{table_path}/rows/buckets={buckets}").saveAsTable(name))
    finally:
        spark.conf.set(OPEN_FILES, writers)
    spark.sql(f"DROP TABLE {name}")  # an external table: its files stay
    # Empty buckets have no file; this one has the columns of a table without flights.
    spark.createDataFrame([], current.schema).write.parquet(f"{table_path}/rows/buckets=0")
    spark.createDataFrame([], "version string").write.parquet(f"{table_path}/finished")


def _starting_flights(spark: SparkSession, table_path: str) -> DataFrame:
    """Rows written by ``init_flight_table``, with their buckets.

    Spark takes buckets from its catalog alone, so the files are a table there while they are looked up.
    """
    rows = spark.read.parquet(f"{table_path}/rows")
    first = rows.select("buckets").first() if "buckets" in rows.columns else None
    if first is None:  # no flights, or a table written without buckets
        return rows
    name = f"flights_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.drop("buckets").schema)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({', '.join(FLIGHT_KEY)}) "
              f"INTO {first.buckets} BUCKETS LOCATION :path", {"path": f"{table_path}/rows/buckets={first.buckets}"})
    flights = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return flights


def read_flight_table(spark: SparkSession, table_path: str, columns: list[str]) -> DataFrame:
    """Surviving flights of a table kept by ``upsert_changes``."""
    flights = _starting_flights(spark, table_path)
    finished = [r.version for r in spark.read.parquet(f"{table_path}/finished").collect()]
    if finished:
        changes = spark.read.parquet(*[f"{table_path}/changes/version={version}" for version in finished])
        # Summaries are maxima in the order of the changes, and so is what several of them add up to.
        latest = changes.groupBy(*FLIGHT_KEY).agg(*[F.max(c).alias(c) for c in changes.columns if c not in FLIGHT_KEY])
        flights = rec.apply_change_summary(flights, latest)
    return flights.select(*columns)


def upsert_changes(spark: SparkSession, summary: DataFrame, table_path: str,
                   columns: list[str]) -> None:
    """Upsert per-flight change summaries into the flight table with these ``columns``.

    The summaries are added as a new version, which counts once it is listed: a stop at any
    point leaves the table as it was or as it will be. A deleted flight stays deleted,
    whatever changes follow, and adding a summary again changes nothing.
    """
    fields = [f"last_{name}" for name in rec.UPDATABLE if name in columns]
    _add_version(summary.select(*FLIGHT_KEY, "deleted", *fields), table_path, "changes", uuid.uuid4().hex)


def updates_stream_merge(spark: SparkSession, source_path: str, schema: StructType,
                         table_path: str, checkpoint_path: str, columns: list[str],
                         max_files_per_trigger: int | None = None) -> None:
    """Fold corrections arriving as files into the flight table at ``table_path``.

    The per-flight summary (any delete; per field the last non-null update by
    updated_at, change_id) is a streaming aggregation kept in the state store, so
    changes may arrive in any order across and within batches. Each batch hands
    over the summaries of the flights it touched, which are upserted.
    """
    changes = _source(spark, source_path, schema, max_files_per_trigger)
    summary = rec.change_summary(changes)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_changes(spark, batch, table_path, columns)

    _run(summary.writeStream.outputMode("update").foreachBatch(merge)
         .option("checkpointLocation", checkpoint_path))


def requests_stream_scoring(spark: SparkSession, source_path: str, schema: StructType,
                            model_path: str, table_path: str, checkpoint_path: str,
                            max_files_per_trigger: int | None = None) -> None:
    """Append (request_id, prob_late, predicted) for each landed request.

    The model is loaded once and fixed for the whole stream; scoring is a map, and
    the Parquet sink's log keeps each batch written exactly once.
    """
    from skylag.plans.jobs import score_requests
    model = PipelineModel.load(model_path)
    requests = _source(spark, source_path, schema, max_files_per_trigger)
    _run(score_requests(model, requests).writeStream.format("parquet").outputMode("append")
         .option("path", table_path).option("checkpointLocation", checkpoint_path))
