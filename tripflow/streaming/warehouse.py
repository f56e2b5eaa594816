"""Keeping all tables in step with a stream of arrival notices."""

import os

from pyspark.sql import DataFrame, SparkSession

from tripflow.plans.warehouse import sync_warehouse
from tripflow.streaming.arrivals import CHECKPOINT


def start_warehouse_sync(spark: SparkSession, notices: DataFrame, lines: DataFrame, lookup_lines: DataFrame, base: str,
                         available_now: bool = True, interval: str = "30 seconds"):
    """Bring the tables under ``base`` up to date after every micro-batch of notices.

    A micro-batch that is repeated after a restart finds its notices taken and
    changes nothing.  Limit the notices read per micro-batch to have the tables
    follow single notices.
    """
    writer = notices.writeStream.foreachBatch(
        lambda batch, _: sync_warehouse(spark, batch, lines, lookup_lines, base)
    ).option("checkpointLocation", os.path.join(base, CHECKPOINT))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
