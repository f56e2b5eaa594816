"""Catalog table operations used to publish each layer.

These wrap the catalog's table commands so every layer is published the same
way: a full refresh replaces a table, an append adds rows, and a rewrite or
widening of a table from its own rows goes through a sibling table, since Spark
will not overwrite a table that the same query reads.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`" if database else f"`{table}`"


def ensure_database(spark: SparkSession, database: str, location: str = None) -> None:
    """Create ``database`` if missing, optionally at an explicit location."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def replace_table(df: DataFrame, table: str) -> None:
    """Full refresh: the table holds exactly ``df``'s rows afterwards.

    The rows go to a sibling table first, so a write that fails leaves the old
    table as it was.
    """
    sibling = _sibling(table)
    df.write.format("parquet").saveAsTable(sibling)
    put_in_place(df.sparkSession, sibling, table)


def put_in_place(spark: SparkSession, sibling: str, table: str) -> None:
    """Let ``table`` hold the rows of ``sibling``, which disappears.

    If the columns are the same, one catalog change points the table at the new
    files: it can be read at every moment and holds either the old rows or the
    new ones.  If they differ, the old table stays under its own name until the
    new one is complete and is then renamed aside, not dropped, so a stop
    between the two renames loses nothing.
    """
    if not spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {sibling} RENAME TO {table}")
        return
    if _columns(spark, table) == _columns(spark, sibling):
        new, old = _location(spark, sibling), _location(spark, table)
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{new}'")
        spark.sql(f"ALTER TABLE {sibling} SET LOCATION '{old}'")
        spark.catalog.refreshTable(table)
        spark.sql(f"DROP TABLE {sibling}")
    else:
        aside = _sibling(table)
        spark.sql(f"ALTER TABLE {table} RENAME TO {aside}")
        spark.sql(f"ALTER TABLE {sibling} RENAME TO {table}")
        spark.sql(f"DROP TABLE {aside}")


def _columns(spark: SparkSession, table: str) -> list:
    return [(f.name, f.dataType) for f in spark.table(table).schema]


def _location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'")
    return rows.first()["data_type"]


def _sibling(table: str) -> str:
    suffix = f"__{uuid.uuid4().hex[:8]}"
    return table.rstrip("`") + suffix + "`" if table.endswith("`") else table + suffix


def rewrite_table(spark: SparkSession, table: str, transform) -> None:
    """Replace ``table`` by ``transform(table)``, which may change its columns."""
    replace_table(transform(spark.table(table)), table)


def widen_table(spark: SparkSession, table: str, columns: dict[str, str], rows: DataFrame) -> None:
    """Add ``columns`` (name to SQL type) to ``table`` and fill it with ``rows``.

    ``rows`` has the table's columns and the new ones, in any order.  They are
    written to a copy of the table's layout with the columns added, which then
    takes the table's place.
    """
    sibling = _sibling(table)
    create_like(spark, sibling, table)
    for name, type_sql in columns.items():
        add_column(spark, sibling, name, type_sql)
    append_rows(rows.select(*spark.table(sibling).columns), sibling)
    put_in_place(spark, sibling, table)


def create_table(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """An empty typed table, unless there is a table of that name."""
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table.replace("`", ""), source="parquet", schema=schema)


def append_rows(df: DataFrame, table: str) -> None:
    """Insert ``df`` into ``table``, matching columns by name."""
    df.write.mode("append").format("parquet").saveAsTable(table)


def create_like(spark: SparkSession, table: str, source: str) -> None:
    """An empty table with ``source``'s schema."""
    spark.sql(f"CREATE TABLE {table} LIKE {source} USING parquet")


def add_column(spark: SparkSession, table: str, name: str, type_sql: str) -> None:
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS (`{name}` {type_sql})")
