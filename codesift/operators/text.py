"""Text features of code: normalisation, unigram and bigram counts, vocabulary and TF-IDF weights.

Weights are sublinear (1 + ln tf), the inverse document frequency is smoothed, ln((1 + N) / (1 + df)) + 1,
and each file's weights are L2-normalised over its vocabulary terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

MAX_FEATURES = 200
MIN_DF = 2
MAX_DF = 0.95

# Python's \s on text: Unicode white space plus U+001C..U+001F.
_WS = r"\s\x1c-\x1f"


def normalize(code: Column) -> Column:
    """Lower-case words of code, with strings, comments and punctuation removed, in this order:
    triple-quoted strings (shortest, across lines), double- then single-quoted runs, comments to the end of
    the line, underscores; then camelCase is split, anything but ASCII letters, digits and white space
    becomes a space, and white space is collapsed and trimmed. Strings go before comments on purpose, so an
    apostrophe in a comment swallows code up to the next apostrophe.
    """
    text = F.regexp_replace(code, r'(?s)""".*?"""', " ")
    text = F.regexp_replace(text, r"(?s)'''.*?'''", " ")
    text = F.regexp_replace(text, r'"[^"]*"', " ")
    text = F.regexp_replace(text, r"'[^']*'", " ")
    text = F.regexp_replace(text, r"#[^\n]*", " ")
    text = F.regexp_replace(text, "_", " ")
    text = F.regexp_replace(text, r"([a-z])([A-Z])", "$1 $2")
    text = F.regexp_replace(text, r"(?U)[^a-zA-Z0-9" + _WS + "]", " ")
    text = F.regexp_replace(text, r"(?U)[" + _WS + "]+", " ")
    return F.lower(F.trim(text))


def normalize_code(files: DataFrame) -> DataFrame:
    return files.select("file_id", normalize(F.col("code")).alias("tokens"))


def terms(tokens: Column) -> Column:
    """Kept tokens (a letter then at least one letter or digit) followed by the bigrams of neighbours."""
    words = F.regexp_extract_all(tokens, F.lit(r"\b[a-z][a-z0-9]+\b"), 0)
    n = F.size(words)
    bigrams = F.when(
        n >= 2,
        F.zip_with(F.slice(words, 1, n - 1), F.slice(words, 2, n - 1), lambda a, b: F.concat(a, F.lit(" "), b)),
    ).otherwise(F.array().cast("array<string>"))
    return F.concat(words, bigrams)


def term_counts(normalized: DataFrame) -> DataFrame:
    """``(file_id, term, tf)`` for every term occurring in a file; counted per task before the shuffle."""
    exploded = normalized.select("file_id", F.explode(terms(F.col("tokens"))).alias("term"))
    return exploded.groupBy("file_id", "term").agg(F.count("*").alias("tf"))


def fit_vocabulary(counts: DataFrame, n_files: int, max_features: int = MAX_FEATURES,
                   min_df: int = MIN_DF, max_df: float = MAX_DF) -> DataFrame:
    """Terms with ``min_df <= df <= max_df * N``, the ``max_features`` with the largest total count (ties by
    term), indexed 0.. in term order, with df and the smoothed idf. ``N`` counts files without terms too.

    The top-k is a bounded ordered limit; the indexing window runs over at most ``max_features`` rows.
    """
    stats = counts.groupBy("term").agg(F.count("*").alias("df"), F.sum("tf").alias("total"))
    kept = stats.where((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df * n_files)))
    top = kept.orderBy(F.col("total").desc(), F.col("term").asc()).limit(max_features)
    indexed = top.withColumn("term_index", (F.row_number().over(Window.orderBy("term")) - 1).cast("int"))
    idf = F.log((1.0 + F.lit(n_files)) / (1.0 + F.col("df"))) + 1.0
    return indexed.select("term", "term_index", F.col("df").cast("bigint"), idf.alias("idf"))


def tfidf_weights(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """L2-normalised sublinear TF-IDF weight of every vocabulary term of every file.

    The vocabulary is broadcast: its size is the ``max_features`` parameter, not the data.
    """
    v = F.broadcast(vocabulary.select("term", "idf"))
    raw = counts.join(v, "term", "inner").withColumn("raw", (1.0 + F.log(F.col("tf"))) * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("file_id")))
    return raw.select("file_id", "term", (F.col("raw") / norm).alias("weight"))


def dense_tfidf(weights: DataFrame, vocabulary: DataFrame, files: DataFrame) -> DataFrame:
    """Per file, the array of weights at each term's index, 0 elsewhere; files without terms get zeros."""
    size = vocabulary.agg(F.count("*").alias("v")).collect()[0].v
    indexed = weights.join(F.broadcast(vocabulary.select("term", "term_index")), "term")
    per_file = indexed.groupBy("file_id").agg(
        F.map_from_entries(F.collect_list(F.struct("term_index", "weight"))).alias("m")
    )
    positions = F.sequence(F.lit(0), F.lit(max(size - 1, 0))) if size > 0 else F.array().cast("array<int>")
    dense = F.transform(positions, lambda i: F.coalesce(F.element_at(F.col("m"), i), F.lit(0.0))) if size > 0 \
        else F.array().cast("array<double>")
    return files.select("file_id").join(per_file, "file_id", "left").select(
        "file_id", F.when(F.col("m").isNull(), F.array_repeat(F.lit(0.0), size)).otherwise(dense).alias("tfidf")
    )


def tfidf_matrix(weights: DataFrame, vocabulary: DataFrame, files: DataFrame) -> DataFrame:
    """Wide table: ``file_id`` and one ``tfidf_<term>`` column per vocabulary term, 0 where absent.

    The columns come from the fitted vocabulary (at most ``max_features`` names), collected as state.
    """
    vocab = [r.term for r in vocabulary.orderBy("term_index").select("term").collect()]
    dense = dense_tfidf(weights, vocabulary, files)
    return dense.select(
        "file_id", *[F.col("tfidf")[i].alias(f"tfidf_{t}") for i, t in enumerate(vocab)]
    )


def top_terms_per_label(weights: DataFrame, labels: DataFrame, k: int = 8) -> DataFrame:
    """Per label, the ``k`` terms with the highest mean weight over all files of that label (absent = 0)."""
    files_per_label = labels.groupBy("quality_label").agg(F.count("*").alias("files"))
    sums = weights.join(labels.select("file_id", "quality_label"), "file_id").groupBy("quality_label", "term").agg(
        F.sum("weight").alias("total")
    )
    names = [r.quality_label for r in files_per_label.select("quality_label").collect()]
    # A term that no file of a label uses has mean 0 there and still takes part in the ranking.
    sums = sums.groupBy("term").pivot("quality_label", names).agg(F.first("total")).fillna(0.0) \
        .unpivot("term", names, "quality_label", "total")
    means = sums.join(F.broadcast(files_per_label), "quality_label").select(
        "quality_label", "term", (F.col("total") / F.col("files")).alias("mean_weight")
    )
    ranked = means.withColumn(
        "rank", F.row_number().over(
            Window.partitionBy("quality_label").orderBy(F.col("mean_weight").desc(), F.col("term").asc())
        ).cast("int")
    ).where(F.col("rank") <= k)
    return ranked.select("quality_label", "rank", "term", "mean_weight")
