"""Applying a user function to every record.

Prefer column expressions where they can say what is needed: they stay in the
JVM.  This is for functions that exist in Python only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sentiflow.session import ship_package


def map_records(df: DataFrame, function: Callable[[dict], dict], added: str = "") -> DataFrame:
    """Apply ``function`` to each record, given and returned as a dictionary.

    ``added`` names the fields that the function adds, with their types, as in
    ``"cleaned string, words int"``.  All other fields keep their types.  The
    records come in Arrow batches, so memory does not grow with the table; an
    error in the function fails the job.
    """
    spark = df.sparkSession
    ship_package(spark)
    extra = spark.createDataFrame([], added) if added else None
    extra_fields = list(extra.toArrow().schema) if added else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([*batch.schema, *extra_fields])
            yield pa.RecordBatch.from_pylist([function(record) for record in batch.to_pylist()], schema=schema)

    return df.mapInArrow(run, StructType([*df.schema, *(extra.schema if added else [])]))
