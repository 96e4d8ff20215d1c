"""Preparing feature rows for models: label codes, an exact stratified split, scaling and class weights."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from codesift.functions.columns import deviation
from codesift.operators import metrics as M
from codesift.operators import syntax as S

LINT_COLUMNS = ["lint_errors", "lint_warnings", "lint_total", "lint_per_loc"]
NUMERIC_FEATURES = M.METRIC_COLUMNS + S.AST_COLUMNS + LINT_COLUMNS
SEED = 42
TEST_SIZE = 0.2
# Hash buckets used to find each class's test quota without ranking a whole class in one task.
SPLIT_BUCKETS = 1024


def label_map(labelled: DataFrame, label: str = "quality_label") -> DataFrame:
    """``(y, label)``: the labels present, numbered from 0 in alphabetical order (bounded by the classes)."""
    labels = labelled.select(F.col(label).alias("label")).where(F.col("label").isNotNull()).distinct()
    return labels.select((F.row_number().over(Window.orderBy("label")) - 1).cast("int").alias("y"), "label")


def encode_labels(labelled: DataFrame, mapping: DataFrame, label: str = "quality_label") -> DataFrame:
    m = F.broadcast(mapping.select(F.col("label").alias(label), "y"))
    return labelled.select("file_id", label).join(m, label, "inner").select("file_id", label, "y")


def test_quotas(class_sizes: dict[int, int], test_size: float = TEST_SIZE) -> dict[int, int]:
    """Test rows per class: ``ceil(test_size * n)`` in all, shared in proportion by largest remainder."""
    n = sum(class_sizes.values())
    total = math.ceil(test_size * n)
    exact = {c: total * size / n for c, size in class_sizes.items()} if n else {}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(quotas.values())
    by_remainder = sorted(exact, key=lambda c: (-(exact[c] - quotas[c]), -class_sizes[c], c))
    for c in by_remainder[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(encoded: DataFrame, seed: int = SEED, test_size: float = TEST_SIZE) -> DataFrame:
    """``(file_id, split, y)`` with exact per-class test quotas, fixed for a seed.

    Rows are ordered within their class by (bucket, hash, file_id), both hashes seeded. The test set is a
    prefix of that order: whole buckets below each class's boundary bucket, plus a ranked part of the
    boundary bucket. Only the per-(class, bucket) counts and one bucket per class are ranked, so no task
    ever holds a whole class, however large.
    """
    sizes = {int(r.y): int(r.n) for r in encoded.groupBy("y").agg(F.count("*").alias("n")).collect()}
    quotas = test_quotas(sizes, test_size)
    spark = encoded.sparkSession
    quota_df = spark.createDataFrame([(c, q) for c, q in quotas.items()], "y int, quota bigint")
    keyed = encoded.select(
        "file_id", "y",
        F.pmod(F.xxhash64(F.lit(seed), "file_id"), F.lit(SPLIT_BUCKETS)).alias("bucket"),
        F.xxhash64(F.lit(seed + 1), "file_id").alias("h"),
    )
    per_bucket = keyed.groupBy("y", "bucket").agg(F.count("*").alias("cnt"))
    before = F.sum("cnt").over(Window.partitionBy("y").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    cum = per_bucket.withColumn("before", F.coalesce(before, F.lit(0))).join(F.broadcast(quota_df), "y")
    placed = keyed.join(F.broadcast(cum), ["y", "bucket"])
    whole_test = F.col("before") + F.col("cnt") <= F.col("quota")
    whole_train = F.col("before") >= F.col("quota")
    boundary = placed.where(~whole_test & ~whole_train)
    ranked = boundary.withColumn(
        "r", F.row_number().over(Window.partitionBy("y", "bucket").orderBy("h", "file_id"))
    ).select("file_id", (F.col("before") + F.col("r") <= F.col("quota")).alias("is_test"))
    fixed = placed.where(whole_test | whole_train).select("file_id", whole_test.alias("is_test"))
    flags = fixed.unionByName(ranked)
    return encoded.select("file_id", "y").join(flags, "file_id").select(
        "file_id", F.when(F.col("is_test"), F.lit("test")).otherwise(F.lit("train")).alias("split"),
        F.col("y").cast("int"),
    )


def class_weights(split: DataFrame) -> DataFrame:
    """Balanced weight ``n / (k * n_c)`` per class over the training rows."""
    train = split.where(F.col("split") == "train")
    counts = train.groupBy("y").agg(F.count("*").alias("n"))
    totals = counts.agg(F.sum("n").alias("total"), F.count("*").alias("k")).collect()[0]
    return counts.select(
        F.col("y").cast("int"), F.col("n").cast("bigint"),
        (F.lit(float(totals.total or 0)) / (F.lit(float(totals.k or 1)) * F.col("n"))).alias("weight"),
    )


def feature_names(vocabulary_terms: list[str]) -> list[str]:
    return NUMERIC_FEATURES + [f"tfidf_{t}" for t in vocabulary_terms]


def fit_scaler(features: DataFrame, split: DataFrame, vocab_size: int) -> list[tuple[float, float]]:
    """Mean and scale (population std, 1 for a constant feature) of every feature over the training rows.

    One aggregation over the training rows; the state has one entry per feature and is returned to the
    driver as the fitted model.
    """
    train = features.join(split.where(F.col("split") == "train").select("file_id"), "file_id", "left_semi")
    aggs = []
    for name in NUMERIC_FEATURES:
        v = F.coalesce(F.col(name).cast("double"), F.lit(0.0))
        aggs += [F.avg(v), deviation(v)]
    for i in range(vocab_size):
        v = F.coalesce(F.col("tfidf")[i], F.lit(0.0))
        aggs += [F.avg(v), deviation(v)]
    row = train.agg(*aggs).collect()[0]
    state = []
    for j in range(0, len(row), 2):
        mean = float(row[j] or 0.0)
        std = float(row[j + 1] or 0.0)
        state.append((mean, std if std != 0.0 else 1.0))
    return state


def apply_scaler(features: DataFrame, state: list[tuple[float, float]]) -> DataFrame:
    """``(value - mean) / scale`` for every feature; the TF-IDF array is scaled element by element."""
    k = len(NUMERIC_FEATURES)
    cols = [
        ((F.coalesce(F.col(name).cast("double"), F.lit(0.0)) - mean) / scale).alias(name)
        for name, (mean, scale) in zip(NUMERIC_FEATURES, state[:k])
    ]
    tf_state = state[k:]
    means = F.array(*[F.lit(m) for m, _ in tf_state]) if tf_state else F.array().cast("array<double>")
    scales = F.array(*[F.lit(s) for _, s in tf_state]) if tf_state else F.array().cast("array<double>")
    tfidf = F.zip_with(
        F.zip_with(F.col("tfidf"), means, lambda v, m: F.coalesce(v, F.lit(0.0)) - m), scales, lambda d, s: d / s
    )
    return features.select("file_id", *cols, tfidf.alias("tfidf"))


def fill_missing(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace null or NaN numeric features and TF-IDF cells by 0; report missing cells before and after."""
    def missing(c):
        return F.col(c).isNull() | F.isnan(F.col(c).cast("double"))

    def cells(df):
        scalar = sum((F.when(missing(c), 1).otherwise(0) for c in NUMERIC_FEATURES), F.lit(0))
        arr = F.coalesce(F.size(F.filter("tfidf", lambda x: x.isNull() | F.isnan(x))), F.lit(0))
        return df.agg(F.sum(scalar + arr).cast("bigint").alias("n"))

    filled = features.select(
        *[c for c in features.columns if c not in NUMERIC_FEATURES and c != "tfidf"],
        *[F.when(missing(c), F.lit(0)).otherwise(F.col(c)).cast(features.schema[c].dataType).alias(c) for c in NUMERIC_FEATURES],
        F.transform(F.coalesce("tfidf", F.array().cast("array<double>")),
                    lambda x: F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(x)).alias("tfidf"),
    )
    before = cells(features).collect()[0].n or 0
    after = cells(filled).collect()[0].n or 0
    report = features.sparkSession.createDataFrame(
        [(int(before), int(after))], "missing_before bigint, missing_after bigint"
    )
    return filled, report
