"""Tolerant loading of the zone lookup file from its stored lines.

Line 1 is the header.  Other lines are split at every comma with quotes as
ordinary characters, so a quoted comma splits the field; a line must have
exactly four fields.  Values keep their double quotes until the location
dimension strips them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.schemas import LOOKUP_COLUMNS
from tripflow.sources.landed import field_count, fields_as_columns, is_data_line


def load_lookup_lines(lines: DataFrame) -> DataFrame:
    """Raw lookup rows ``(line_no, LocationID, Borough, Zone, service_zone)``."""
    data = lines.filter(is_data_line(F.col("line_no")))
    good = data.filter(field_count(F.col("line")) == F.lit(len(LOOKUP_COLUMNS)))
    return good.select("line_no", *fields_as_columns(F.col("line"), LOOKUP_COLUMNS))


def lookup_reject_count(lines: DataFrame) -> DataFrame:
    """Data lines of the lookup file that the tolerant load rejects."""
    data = lines.filter(is_data_line(F.col("line_no")))
    return data.filter(field_count(F.col("line")) != F.lit(len(LOOKUP_COLUMNS)))


# Reference SQL (DuckDB dialect) for the raw lookup rows over ``zone_lookup``.
RAW_LOOKUP_SQL = """
SELECT line_no,
    NULLIF(f[1], '') AS LocationID, NULLIF(f[2], '') AS Borough,
    NULLIF(f[3], '') AS Zone, NULLIF(f[4], '') AS service_zone
FROM (SELECT line_no, string_split(line, ',') AS f FROM zone_lookup WHERE line_no <> 1)
WHERE len(f) = 4
"""
