"""From raw documents to training tokens: the stages of the text pipeline, each written and read again."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codesift.llm import bpe
from codesift.llm.common import join_details, saved
from codesift.llm.decontaminate import find_leaks
from codesift.llm.language import UNDETERMINED, identify_language, train_language
from codesift.llm.near_duplicates import near_duplicates
from codesift.llm.queries import RANK_FILE
from codesift.llm.repeats import remove_repeats

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: The least share of known first and last letters in a learned language; nearly all held-out texts have more.
KNOWN = 0.85


def _only(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    return join_details(docs, saved(ids.select("doc_id"), "pipeline-ids"), "doc_id", how, F.lit(1))


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents without letters and those whose words fit no learned language well."""
    found = identify_language(docs, train_language(docs), with_known=True)
    foreign = (F.col("score") < 0.3) | (F.col("known") < KNOWN)
    return _only(docs, found.where((F.col("lang_pred") == UNDETERMINED) | foreign), "left_anti")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return _only(docs, near_duplicates(docs).where("doc_id <> component_id"), "left_anti")


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cuts passages that stand in several places, with the whole characters at their edges."""
    others = [name for name in docs.columns if name not in ("doc_id", "text", "n_chars")]
    kept = remove_repeats(docs, carried=others, whole_characters=True)
    kept = kept.select("doc_id", "carried.*", F.col("kept").cast("string").alias("text"))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    leaks = find_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return _only(docs, leaks.select("doc_id").distinct(), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of each document."""
    return bpe.encode_texts(docs, bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)))


STAGES: list[tuple[str, Stage]] = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark items", drop_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table in ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), "pipeline-" + name.replace(" ", "-"))
    return docs
