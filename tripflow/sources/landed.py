"""Tolerant loading of landed trip files from their stored lines.

A landed file version is a set of rows ``(file_key, etag, line_no, line)``.
Line 1 is the header.  Every other line is split at every comma, quotes being
ordinary characters; a line with exactly 19 fields loads as one raw row and any
other line is rejected.  Everything is one narrow projection and filter per
line, so loading scales with the number of file splits and never shuffles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions import parsing as P
from tripflow.schemas import RAW_TRIP_COLUMNS, SIGN_STRIPPED_MONEY

VERSION = ["file_key", "etag"]
LINE_KEY = ["file_key", "etag", "line_no"]


def split_fields(line: Column) -> Column:
    """All comma-separated fields of a line, empty trailing fields kept."""
    return F.split(line, ",", -1)


def field_count(line: Column) -> Column:
    return F.size(split_fields(line))


def is_data_line(line_no: Column) -> Column:
    """Every line but the first of a version is data."""
    return line_no != F.lit(1)


def named_fields(parts: Column, names) -> list:
    """The fields of a line already split, as named columns; an empty field is NULL."""
    return [P.empty_to_null(F.get(parts, i)).alias(name) for i, name in enumerate(names)]


def fields_as_columns(line: Column, names) -> list:
    """The fields of a line as named columns; an empty field is NULL."""
    return named_fields(split_fields(line), names)


def lines_of_versions(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """The landed lines of the given ``(file_key, etag)`` versions.

    The smallest and largest file key are also pushed to the scan, so Parquet
    statistics or a key-partitioned landing table skip other periods' files.
    """
    first, last = versions.agg(F.min("file_key"), F.max("file_key")).first()
    return lines.filter(F.col("file_key").between(F.lit(first), F.lit(last))).join(versions, on=VERSION)


def load_trip_lines(lines: DataFrame) -> DataFrame:
    """Raw trip rows from landed lines: header skipped, malformed lines rejected.

    One row per loaded line, named by ``file_key``, ``etag`` and ``line_no``,
    with the 19 raw string columns of the trip table.
    """
    data = lines.filter(is_data_line(F.col("line_no")))
    good = data.filter(field_count(F.col("line")) == F.lit(len(RAW_TRIP_COLUMNS)))
    return good.select(*LINE_KEY, *fields_as_columns(F.col("line"), RAW_TRIP_COLUMNS))


def reject_report(lines: DataFrame) -> DataFrame:
    """Per file version: data lines, lines loaded and lines rejected."""
    is_data = is_data_line(F.col("line_no"))
    loads = field_count(F.col("line")) == F.lit(len(RAW_TRIP_COLUMNS))
    return lines.groupBy(*VERSION).agg(
        F.count_if(is_data).cast("long").alias("data_lines"),
        F.count_if(is_data & loads).cast("long").alias("loaded_lines"),
        F.count_if(is_data & ~loads).cast("long").alias("rejected_lines"),
    )


# How each raw field must parse for the cleaning step to accept it.  Rate
# code, payment type and the flag are never parsed, so they never fail.
def _parse_rule(name):
    if name in ("VendorID", "passenger_count", "PULocationID", "DOLocationID"):
        return P.try_integer
    if name in ("tpep_pickup_datetime", "tpep_dropoff_datetime", "ingestion_time"):
        return P.try_datetime
    if name in SIGN_STRIPPED_MONEY:
        return lambda v: P.try_number(P.strip_minus(v))
    if name in ("trip_distance", "congestion_surcharge"):
        return P.try_number
    return None


def bad_line_reason(line: Column) -> Column:
    """Why a data line cannot be loaded and cleaned, or NULL for a good line.

    'field_count' when the line does not have 19 fields, else the name of
    the first present field that does not parse.  The fields are checked by
    one higher-order expression over the split line, so the line is split
    once for the checks however the expression is placed in a plan.
    """
    parts = split_fields(line)

    def failed(x, i):
        value = P.empty_to_null(x)
        verdict = F.lit(False)
        for idx, name in enumerate(RAW_TRIP_COLUMNS):
            rule = _parse_rule(name)
            if rule is not None:
                verdict = F.when(i == F.lit(idx), value.isNotNull() & rule(value).isNull()).otherwise(verdict)
        return verdict

    first = F.array_position(F.transform(parts, failed), F.lit(True))
    names = F.array(*[F.lit(n) for n in RAW_TRIP_COLUMNS])
    return F.when(F.size(parts) != F.lit(len(RAW_TRIP_COLUMNS)), F.lit("field_count")).when(
        first > 0, F.element_at(names, first.cast("int"))
    )


def classify_lines(lines: DataFrame, keep=()) -> DataFrame:
    """Every data line with its raw columns and the reason it is bad, if any.

    ``keep`` names extra columns of ``lines`` to carry through.  Fields of
    lines with the wrong field count are NULL.
    """
    # Split in a step of its own, or each field would split the line for itself.
    data = lines.filter(is_data_line(F.col("line_no"))).withColumn("_parts", split_fields(F.col("line")))
    ok = F.size("_parts") == F.lit(len(RAW_TRIP_COLUMNS))
    fields = named_fields(F.col("_parts"), RAW_TRIP_COLUMNS)
    return data.select(
        *keep,
        *LINE_KEY,
        "line",
        *[F.when(ok, f).alias(n) for f, n in zip(fields, RAW_TRIP_COLUMNS)],
        bad_line_reason(F.col("line")).alias("reason"),
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """Bad lines only, with the reason each was set aside and the raw line."""
    return (
        classify_lines(lines)
        .filter(F.col("reason").isNotNull())
        .select(*LINE_KEY, "reason", "line")
    )


def loadable_rows(lines: DataFrame) -> DataFrame:
    """Good lines only, as raw trip rows: the rows that reach the raw table."""
    return (
        classify_lines(lines)
        .filter(F.col("reason").isNull())
        .select(*LINE_KEY, *RAW_TRIP_COLUMNS)
    )


# ---- reference SQL (DuckDB dialect) ------------------------------------------

_FIELDS = ",\n    ".join(
    f"NULLIF(f[{i + 1}], '') AS \"{name}\"" for i, name in enumerate(RAW_TRIP_COLUMNS)
)

LOAD_TRIP_FILES_SQL = f"""
SELECT file_key, etag, line_no,
    {_FIELDS}
FROM (SELECT file_key, etag, line_no, string_split(line, ',') AS f
      FROM landed_lines WHERE line_no <> 1)
WHERE len(f) = 19
"""

LOAD_REJECT_REPORT_SQL = """
SELECT file_key, etag,
    COUNT(*) FILTER (WHERE line_no <> 1) AS data_lines,
    COUNT(*) FILTER (WHERE line_no <> 1 AND len(string_split(line, ',')) = 19) AS loaded_lines,
    COUNT(*) FILTER (WHERE line_no <> 1 AND len(string_split(line, ',')) <> 19) AS rejected_lines
FROM landed_lines GROUP BY 1, 2
"""


# Date, optionally followed by a time of day with optional fraction.
_ISO_TIME = r"^\d{4}-\d{1,2}-\d{1,2}([ T]\d{1,2}:\d{1,2}(:\d{1,2}(\.\d{0,9})?)?)?$"


def _bad_sql(i, name):
    v = f"NULLIF(f[{i + 1}], '')"
    if name in ("VendorID", "passenger_count", "PULocationID", "DOLocationID"):
        # Integers: the text must be a finite number that rounds into range.
        return f"{v} IS NOT NULL AND NOT COALESCE(isfinite(TRY_CAST({v} AS DOUBLE)), FALSE)"
    if name in ("trip_distance", "congestion_surcharge"):
        return f"{v} IS NOT NULL AND NOT COALESCE(isfinite(TRY_CAST({v} AS DOUBLE)), FALSE)"
    if name in SIGN_STRIPPED_MONEY:
        return f"{v} IS NOT NULL AND NOT COALESCE(isfinite(TRY_CAST(REPLACE({v}, '-', '') AS DOUBLE)), FALSE)"
    if name in ("tpep_pickup_datetime", "tpep_dropoff_datetime", "ingestion_time"):
        iso = f"regexp_matches({v}, '{_ISO_TIME}')"
        return f"{v} IS NOT NULL AND (TRY_CAST({v} AS TIMESTAMP) IS NULL OR NOT {iso})"
    return None


_REASONS = "\n        ".join(
    f"WHEN {cond} THEN '{name}'"
    for name, cond in ((n, _bad_sql(i, n)) for i, n in enumerate(RAW_TRIP_COLUMNS))
    if cond
)

# Every data line with its 19 fields and the reason it is bad (NULL if good).
CLASSIFIED_LINES_SQL = f"""
SELECT file_key, etag, line_no, line,
    {_FIELDS},
    CASE WHEN len(f) <> 19 THEN 'field_count'
    {_REASONS}
    END AS reason
FROM (SELECT *, string_split(line, ',') AS f FROM landed_lines WHERE line_no <> 1)
"""

QUARANTINE_BAD_LINES_SQL = f"""
SELECT file_key, etag, line_no, reason, line FROM ({CLASSIFIED_LINES_SQL})
WHERE reason IS NOT NULL
"""
