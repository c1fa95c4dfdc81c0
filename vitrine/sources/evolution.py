"""Reading landings whose later days add columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_evolving(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read Parquet landings written with different column sets, matching columns by name.

    Parquet schema merging unions the file schemas by name; a column absent
    from older files reads as NULL there. With ``schema`` the result takes its
    column order and types, and columns no file has yet are added as NULL.
    """
    merged = spark.read.option("mergeSchema", "true").parquet(path)
    if schema is None:
        return merged
    present = set(merged.columns)
    return merged.select(*[(F.col(f.name) if f.name in present else F.lit(None))
                           .cast(f.dataType).alias(f.name) for f in schema.fields])
