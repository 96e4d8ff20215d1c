"""Jobs over a folder of tables (``<name>.parquet``): each applies one text operation to a whole table."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from codesift.llm import bpe, chat, licenses, middle
from codesift.llm.common import fold
from codesift.llm.decontaminate import find_leaks
from codesift.llm.language import identify_language, train_language
from codesift.llm.loops import collapse_runs
from codesift.llm.near_duplicates import near_duplicates
from codesift.llm.packing import pack_documents
from codesift.llm.quality import score_quality, train_quality
from codesift.llm.repeats import remove_repeats
from codesift.llm.search import quantised, top_k
from codesift.llm.toxicity import score_toxicity, train_toxicity

#: The rank file in the folder of tokenizers that encodes text in many languages.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: The tokenizer file in that folder whose tokens never span white space.
WORD_FILE = "word_bpe_49k.json"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Which language is each document in? The model learns from two thirds of them; the rest are held out."""
    docs = _table(spark, root, "documents")
    held_out = fold("doc_id", 3) == 1
    model = train_language(docs.where(~held_out))
    return identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_shares")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely is each document well written? Learned from the labels of three quarters of them."""
    docs = _table(spark, root, "documents")
    held_out = fold("doc_id", 4) == 2
    net = train_quality(docs, _table(spark, root, "labels").where(~held_out))
    predicted = (F.col("score") >= 0.7).cast("int")
    return score_quality(docs, net).select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely is each document toxic? Learned from the labels of four fifths of them."""
    docs = _table(spark, root, "documents")
    held_out = fold("doc_id", 5) == 0
    model = train_toxicity(docs, _table(spark, root, "labels").where(~held_out))
    predicted = (F.col("score") >= 0.5).cast("int")
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the formatted text.

    ``turns_sha256`` covers role, line break, text and line break of every turn; ``loss_chars`` and
    ``loss_sha256`` cover the text that a model would be trained to write.
    """
    read = chat.format_chats(turns).select(
        "conv_id",
        chat.read_chats(F.col("formatted")).alias("turns"),
        chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
    spelled = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(spelled, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Which licenses does each document name, by a fixed phrase or by a whole notice?

    ``base_labels`` come from the phrases alone; ``labels`` add those of the notices. ``score`` is 1 with a
    phrase, else how much of the best notice was found.
    """
    docs = _table(spark, root, "documents")
    places = licenses.find_phrases(docs)
    notices = licenses.match_notices(docs).groupBy("doc_id").agg(
        F.collect_set("label").alias("found"), F.max("containment").alias("containment")
    )
    named = F.array_distinct(F.col("places.label"))
    found = F.coalesce("found", F.expr("cast(array() as array<string>)"))
    return places.join(notices, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        F.array_join(F.array_sort(named), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, found)), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )


def token_digests(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document by the byte-level rank file in ``tokenizers`` and decode it again.

    ``tokenizers`` is a folder that the driver can read; without it, the environment's ``TOKENIZER_DIR``.
    """
    ranks = bpe.read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return bpe.encode_texts(_table(spark, root, "documents"), ranks, with_decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors closest to each fiftieth one by the inner product of whole numbers."""
    vectors = _table(spark, root, "embeddings").select("vec_id", quantised(F.col("embedding")).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 50 == 0)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are copies or near copies of each other, and which one of each group stays?"""
    groups = near_duplicates(_table(spark, root, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def unique_text(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages of 200 bytes or more that occur twice in the corpus?"""
    kept = remove_repeats(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def leaked_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold which benchmark items, and where?"""
    return find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def middle_digests(spark: SparkSession, root: str) -> DataFrame:
    """Rearrange documents for fill-in-the-middle training, and rebuild them from what came out.

    ``output_sha256`` covers the training text, ``restored_sha256`` the document rebuilt from it.
    """
    made = middle.training_texts(_table(spark, root, "documents"))

    def digest(frames: list[bytes]) -> str:
        whole = hashlib.sha256()
        for part in middle.stream(frames):
            whole.update(part)
        return whole.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = []
            for row, form in enumerate(batch.column(2).to_pylist()):
                output = batch.column(5)[row].as_py()
                pairs.append((digest(output), digest(middle.restored_frames(output, form))))
            columns = [pa.array([pair[i] for pair in pairs], pa.string()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *columns], names=schema.names)

    kept = made.drop("output").schema.fields
    schema = StructType([*kept, StructField("output_sha256", StringType()), StructField("restored_sha256", StringType())])
    return made.mapInArrow(run, schema).withColumnRenamed("n_units", "n")


def loop_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of each document, its longest one, and what is left when each run keeps one period.

    ``exponent_milli`` says how often the longest run repeats, in thousandths. ``runs_sha256`` covers a line
    ``start,length,period`` for each run, ``collapsed_sha256`` the words that stay, with single spaces between them.
    """
    found = collapse_runs(docs)
    line = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), F.array_join(line, "").alias("lines"), "collapsed")
    length, start, period = F.col("longest.length"), -F.col("longest.start"), -F.col("longest.period")
    return found.select(
        "doc_id",
        "n_runs",
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents into training sequences of 2,048 tokens, and say where each piece went.

    ``tokenizers`` is a folder that the driver can read; without it, the environment's ``TOKENIZER_DIR``.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], WORD_FILE), encoding="utf-8") as file:
        packed = pack_documents(_table(spark, root, "documents"), file.read())
    columns = ["doc_tokens", "sequence_id", "offset"]
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), *columns)
