"""Keeping the silver order-item table current from a stream of item versions.

The target stores the raw winning version of each item, hash-bucketed by id
into date-free partitions. A micro-batch rewrites only the buckets its rows
touch: it reads their current rows, adds the batch, keeps the version the
silver rules would choose, and commits those buckets as a new version.
Choosing is order-independent, so any arrival order and any replay of a
batch give the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.dedupe import latest_per_key
from vitrine.plans.silver import silver_order_items
from vitrine.schemas import ORDER_LINES
from vitrine.sources.files import NO_AGE_LIMIT, list_dirs
from vitrine.sources.writers import read_partitioned, write_partitioned

BUCKETS = 64
BUCKET = "bucket"


def bucket_of(id_col: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(id_col), F.lit(BUCKETS)).cast("int")


def merge_versions(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Merge one batch of raw item versions into the bucketed target."""
    incoming = batch.select(*ORDER_LINES.fieldNames()).withColumn(BUCKET, bucket_of(F.col("id")))
    touched = sorted(r[0] for r in incoming.select(BUCKET).distinct().collect())
    if not touched:
        return
    stored = {d.split("=", 1)[1] for v in list_dirs(spark, target) for d in list_dirs(spark, f"{target}/{v}")
              if d.startswith(f"{BUCKET}=")}
    current = None
    if stored & {str(b) for b in touched}:
        current = (read_partitioned(spark, target, BUCKET)
                   .filter(F.col(BUCKET).isin(*touched))
                   .select(*ORDER_LINES.fieldNames(), BUCKET))
    combined = incoming if current is None else incoming.unionByName(current)
    winners = latest_per_key(combined.drop(BUCKET), ["id"], "created_at").withColumn(
        BUCKET, bucket_of(F.col("id")))
    write_partitioned(winners, target, BUCKET, ["id"])


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """The silver order-item table over the target's current winning versions."""
    raw = read_partitioned(spark, target, BUCKET).select(*ORDER_LINES.fieldNames())
    return silver_order_items(raw)


def run_upsert(spark: SparkSession, source: str, target: str, checkpoint: str,
               files_per_batch: int = 1) -> None:
    """Merge every available file of item versions into the target, then stop."""
    stream = (spark.readStream.schema(ORDER_LINES).option("maxFilesPerTrigger", files_per_batch)
              .option("maxFileAge", NO_AGE_LIMIT).parquet(source))
    query = (stream.writeStream
             .foreachBatch(lambda batch, _batch_id: merge_versions(spark, batch, target))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
