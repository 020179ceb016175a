"""Delivered monthly CSV files, parsed line by line with built-in expressions.

A delivered file is held as rows (file_name, line_no, line). Each line has one
trailing carriage return and a leading byte-order mark stripped; lines equal to
the header are skipped wherever they stand; every other line is either a
well-formed data row (exactly 25 comma-separated fields, double quotes may
enclose commas and are removed, each non-empty field parses as its declared
type, empty means null, text verbatim) or a reject with the first problem found.

Every step is a per-row expression (regex tokenising, strict casts), so parsing
is a map with no shuffle and no Python, and a broken line never fails the job.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Header of a delivered file: field names in file order.
HEADER_FIELDS = [
    "FlightDate", "Airline", "Marketing_Airline_Network", "Flight_Number_Marketing_Airline",
    "Tail_Number", "Origin", "OriginCityName", "OriginState", "Dest", "DestState", "CRSDepTime",
    "DepDelayMinutes", "DepartureDelayGroups", "TaxiOut", "AirTime", "TaxiIn", "CRSArrTime",
    "ArrDelayMinutes", "ArrDel15", "ArrivalDelayGroups", "Distance", "Month", "DayOfWeek",
    "Cancelled", "Diverted",
]
HEADER = ",".join(HEADER_FIELDS)

# Output column name and declared type of each header field, in file order.
FIELD_TYPES = [
    ("flight_date", "date"), ("airline", "string"), ("marketing_airline_network", "string"),
    ("flight_number_marketing_airline", "int"), ("tail_number", "string"), ("origin", "string"),
    ("origin_city_name", "string"), ("origin_state", "string"), ("dest", "string"),
    ("dest_state", "string"), ("crs_dep_time", "int"), ("dep_delay_minutes", "double"),
    ("departure_delay_groups", "int"), ("taxi_out", "double"), ("air_time", "double"),
    ("taxi_in", "double"), ("crs_arr_time", "int"), ("arr_delay_minutes", "double"),
    ("arr_del15", "double"), ("arrival_delay_groups", "int"), ("distance", "double"),
    ("month", "int"), ("day_of_week", "int"), ("cancelled", "boolean"), ("diverted", "boolean"),
]
FEED_COLUMNS = [name for name, _ in FIELD_TYPES]

# One field after its comma (the text gets one in front): a double-quoted run that ends the
# field (quotes doubled inside), or a run without commas. Possessive repeats need no stack.
_FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'
_INT = r"^[+-]?[0-9]+$"
_DOUBLE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def feed_schema_ddl() -> str:
    return ", ".join(f"{name} {typ}" for name, typ in FIELD_TYPES)


def _clean_text() -> Column:
    no_cr = F.regexp_replace(F.col("line"), r"\r\z", "")
    return F.regexp_replace(no_cr, r"^\uFEFF", "")


def _typed(raw: Column, typ: str) -> Column:
    """Typed value of one unquoted field: null when empty or when it does not parse."""
    if typ == "string":
        return F.when(raw != F.lit(""), raw)
    if typ == "int":
        return F.when(raw.rlike(_INT), raw.try_cast("int"))
    if typ == "double":
        return F.when(raw.rlike(_DOUBLE), raw.try_cast("double"))
    if typ == "date":
        return F.when(raw.rlike(_DATE), F.try_to_date(raw, "yyyy-MM-dd"))
    if typ == "boolean":
        return F.when(raw == F.lit("True"), F.lit(True)).when(raw == F.lit("False"), F.lit(False))
    raise ValueError(typ)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its kind ('header', 'row', 'reject'), reason and typed fields.

    Built as a few narrow projections (text, tokens, raw fields, typed fields,
    verdict) so each stays small enough for whole-stage code generation.
    """
    base = ["file_name", "line_no", "line"]
    raw = [f"_raw_{name}" for name in FEED_COLUMNS]
    staged = (lines.select(*base, _clean_text().alias("_text"))
              .withColumn("_tokens", F.regexp_extract_all(
                  F.concat(F.lit(","), F.col("_text")), F.lit(_FIELD), 1)))
    staged = staged.select(*base, "_text", F.size("_tokens").alias("_n"),
                           *[_unquote_col(F.get(F.col("_tokens"), i)).alias(r)
                             for i, r in enumerate(raw)])
    staged = staged.select(*base, "_text", "_n", *raw,
                           *[_typed(F.col(r), typ).alias(name)
                             for r, (name, typ) in zip(raw, FIELD_TYPES)])
    reason = (F.when(F.col("_text") == F.lit(""), F.lit("empty line"))
              .when(F.col("_n") != F.lit(len(FIELD_TYPES)),
                    F.concat(F.lit("expected 25 fields, found "), F.col("_n").cast("string"))))
    for field_name, r, name in zip(HEADER_FIELDS, raw, FEED_COLUMNS):
        reason = reason.when((F.col(r) != F.lit("")) & F.col(name).isNull(),
                             F.lit(f"bad {field_name}"))
    is_header = F.col("_text") == F.lit(HEADER)
    kind = (F.when(is_header, F.lit("header"))
            .when(reason.isNull(), F.lit("row")).otherwise(F.lit("reject")))
    # The verdict is emitted through a one-element generator: filters on it stay
    # above the parse instead of being inlined into the scan once per reference.
    verdict = F.struct(kind.alias("kind"), F.when(~is_header, reason).alias("reason"),
                       *[F.col(c) for c in FEED_COLUMNS])
    return staged.select(*base, F.inline(F.array(verdict)))


def _unquote_col(raw: Column) -> Column:
    """A double-quoted field without its quotes, doubled quotes made single."""
    whole = r'(?s)^"(.*)"\z'  # a field may hold any character, line ends included
    return F.when(raw.rlike(whole), F.regexp_replace(F.regexp_extract(raw, whole, 1), '""', '"')).otherwise(raw)


def parse_feed(lines: DataFrame) -> DataFrame:
    """Well-formed data lines as typed flight rows: file_name, line_no, then the 25 fields."""
    return (classify_lines(lines).where(F.col("kind") == F.lit("row"))
            .select("file_name", "line_no", *FEED_COLUMNS))


def feed_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are neither header nor well-formed row, as delivered, with a reason."""
    return (classify_lines(lines).where(F.col("kind") == F.lit("reject"))
            .select("file_name", "line_no", "line", "reason"))


def line_kind_counts(lines: DataFrame) -> DataFrame:
    """Lines per kind (header, row, reject): the ingest's accounting."""
    return classify_lines(lines).groupBy("kind").agg(F.count(F.lit(1)).alias("lines"))


def ingest_feed(lines: DataFrame, rows_path: str, rejects_path: str) -> dict[str, int]:
    """Write typed rows and quarantined lines, partitioned by file.

    Each file's partition is overwritten (dynamic partition overwrite), so running
    again over the same files replaces their rows instead of adding to them.
    Returns the line counts per kind.
    """
    classified = classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    (classified.where(F.col("kind") == "row").select("file_name", "line_no", *FEED_COLUMNS)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_name").parquet(rows_path))
    (classified.where(F.col("kind") == "reject").select("file_name", "line_no", "line", "reason")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_name").parquet(rejects_path))
    kinds = classified.groupBy("kind").agg(F.count(F.lit(1)).alias("lines")).collect()
    classified.unpersist()
    return {r["kind"]: r["lines"] for r in kinds}


def ingested_rows(spark: SparkSession, rows_path: str) -> DataFrame:
    """The typed rows that ``ingest_feed`` wrote."""
    schema = f"file_name string, line_no int, {feed_schema_ddl()}"
    return spark.read.schema(schema).parquet(rows_path).select("file_name", "line_no", *FEED_COLUMNS)


def read_feed_files(spark: SparkSession, path: str, infer: bool = True) -> DataFrame:
    """Read delivered CSV files with Spark's CSV reader, as the original jobs do.

    With ``infer`` the reader infers column types (an extra pass over the files);
    otherwise the declared schema is used and unparsable fields become null.
    """
    reader = spark.read.option("header", True)
    if infer:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(", ".join(f"{f} {t}" for f, (_, t) in zip(HEADER_FIELDS, FIELD_TYPES)))
    return reader.csv(path)
