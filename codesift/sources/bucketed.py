"""Tables with one current row for each key, cut into buckets of which a merge rewrites only those it touches.

A bucket holds the keys of one hash value, so a repository of any size spreads over all of them. A merge writes the
touched buckets as a new version, with a list that names the version of every bucket, and completes it last. A merge that
stops midway leaves the table as it was; readers of older versions are not disturbed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from codesift.sources import versioned

BUCKET_BYTES = 1 << 30


def _places(spark: SparkSession, root: str) -> dict[int, int]:
    """The version that holds each bucket; -1 where a bucket has no rows yet."""
    newest = versioned.latest_path(spark, root)
    if newest is None:
        return {}
    return {row.bucket: row.version for row in spark.read.schema("bucket int, version int").json(f"{newest}/places").collect()}


def _rows(spark: SparkSession, root: str, schema: StructType, places: dict[int, int]) -> DataFrame:
    paths = [f"{root}/v={version}/rows/bucket={bucket}" for bucket, version in places.items() if version >= 0]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The current rows; none if nothing was merged yet."""
    return _rows(spark, root, schema, _places(spark, root))


def merge(new: DataFrame, root: str, keys: list[str], newest_first: list[Column], buckets: int | None = None) -> DataFrame:
    """Merges rows into the table under ``root`` and returns it: for each key the row that ``newest_first`` puts first.

    The first merge fixes the number of ``buckets``, by default one for each gigabyte of its input. Rows are shuffled once,
    by bucket. Only one merge may run at a time.
    """
    spark = new.sparkSession
    places = _places(spark, root)
    if not places:
        size = int(str(new._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        places = dict.fromkeys(range(buckets or max(size // BUCKET_BYTES, 8)), -1)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(len(places))).cast("int").alias("bucket")
    touched = [row.bucket for row in new.select(bucket).distinct().collect()]
    if touched:
        old = _rows(spark, root, new.schema, {number: places[number] for number in touched})
        rows = old.unionByName(new).select("*", bucket).repartition("bucket")
        place = F.row_number().over(Window.partitionBy("bucket", *keys).orderBy(*newest_first))
        current = rows.withColumn("_place", place).where("_place = 1").drop("_place")
        path = versioned.next_version(spark, root)
        current.write.partitionBy("bucket").parquet(f"{path}/rows")
        places |= dict.fromkeys(touched, int(path.rsplit("=", 1)[1]))
        spark.createDataFrame(list(places.items()), "bucket int, version int").coalesce(1).write.json(f"{path}/places")
        versioned.complete(spark, path)
    return _rows(spark, root, new.schema, places)
