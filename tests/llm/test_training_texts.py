"""Fill-in-the-middle texts, periodic runs and packing on small made-up rows."""

import gc
import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from codesift.llm import bpe, loops, middle, packing
from codesift.llm.hashing import word_hashes
from codesift.llm.repeats import remove_repeats

ODD = [None, "", " ", "\n\n", "one", " one  two\t", "é" * 50, "日本 語 " * 30, "a <P> b", "x" * 300, "a b " * 90]


def tokenizer_file(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def documents(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return frame.withColumn("id", F.lit("x")).withColumn("frames", F.lit(1)).withColumn("crawl date", F.lit(None).cast("int"))


def test_texts_cut_in_several_frames_can_be_rebuilt(spark):
    framed = middle.frame_texts(documents(spark, ODD), size=16)
    every = middle.fill_in_middle(middle.planned_cuts(framed, rate=100, suffix_first=50))
    forms = set()
    for row in every.collect():
        text = ODD[row.doc_id] or ""
        rebuilt = b"".join(middle.stream(middle.restored_frames(row.output, row.form))).decode()
        whole = b"".join(middle.stream(row.output)).decode()
        forms.add(row.form)
        assert rebuilt == text
        assert (row.form == "plain") == (text in ("", "a <P> b"))
        if row.form != "plain":
            prefix, rest = text[: row.prefix_chars], text[row.prefix_chars :]
            parts = "<P>" + prefix, "<S>" + rest[row.middle_chars :], "<M>" + rest[: row.middle_chars]
            assert whole == "".join(parts if row.form == "psm" else (parts[1], parts[0], parts[2]))
            assert not prefix or prefix == text or not prefix[-1].isspace()  # units end with a word
    assert forms == {"plain", "psm", "spm"}


def plain_runs(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start >= max(period, least - period):
                found.setdefault((start, at - start + period), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_match_a_plain_search(spark):
    rng = random.Random(7)
    texts = [None, "", "a", "a " * 11, "a " * 12, "A a " * 40]
    for _ in range(60):
        words = [str(rng.randrange(rng.choice([1, 2, 3, 40]))) for _ in range(rng.randrange(300))]
        start = rng.randrange(len(words) + 1)
        period = rng.randint(1, 60)
        texts.append(" ".join(words[:start] + (words[start : start + period] * 20)[: len(words) - start]))
    rows = loops.find_runs(documents(spark, texts), tile=16).collect()  # tiles much shorter than most texts
    for doc, text in enumerate(texts):
        wanted = plain_runs((text or "").split(), 12)
        assert sorted((row.start, row.length, row.period) for row in rows if row.doc_id == doc) == wanted
    kept = {row.doc_id: row.collapsed for row in loops.collapse_runs(documents(spark, texts)).collect()}
    assert (kept[0], kept[3], kept[4], kept[5]) == ("", " ".join("a" * 11), "a", "A a")


def test_a_run_over_many_tiles_is_one_run():
    words = word_hashes(["a b c " * 500])
    rows = loops.fragments(words, 12, tile=16)
    assert len(rows) > 5 and set(rows[:, 1]) == {3} and (rows[:, 2].min(), rows[:, 3].max()) == (0, 1497)


def test_packing_fills_sequences():
    lengths = [random.Random(i).choice([3, 40, 300, 1500, 5000]) for i in range(900)]
    pieces = np.array(list(packing.assign(lengths, 2048)))
    for doc, length in enumerate(lengths):
        at = 0
        for start, size in sorted(map(tuple, pieces[pieces[:, 0] == doc][:, 1:3])):
            assert start == at
            at += size
        assert at == length
    full = np.bincount(pieces[:, 3], pieces[:, 2])
    assert (full[full < 2048].astype(int) & (full[full < 2048].astype(int) - 1) == 0).all() and (full == 2048).mean() > 0.97


def test_packing_spreads_the_cost():
    lengths = [random.Random(i).choice([3, 40, 300, 700, 1200]) for i in range(2000)]

    def spread(sequence, length):
        return np.bincount(sequence, packing.cost(length.astype(float)))[:-12].std()  # without the short last ones

    pieces = np.array(list(packing.assign(lengths, 2048)))
    ends = np.cumsum(lengths)
    cuts = np.union1d(ends, np.arange(0, ends[-1], 2048))  # documents one after the other, cut where a sequence is full
    assert spread(pieces[:, 3], pieces[:, 2]) < 0.7 * spread(cuts[:-1] // 2048, np.diff(cuts))


def test_packed_ids_are_those_of_the_tokenizer(spark):
    contents = tokenizer_file("word_bpe_49k.json").decode()
    tokenizer = Tokenizer.from_str(contents)
    texts = [*ODD, "Don't, DON'T. it'. 12.5%!! (a), x y ΟΔΟΣ. é ́a İ ﬁ <|endoftext|>. <|ENDOFTEXT|>", "O.K.?! a's. b's, 3).", "long " * 3000]
    found = {}
    for row in packing.pack_documents(documents(spark, texts), contents).collect():
        found.setdefault(row.doc_id, []).append((row.start, bytes(row.token_ids)))
    for doc, text in enumerate(texts):
        ids = np.frombuffer(b"".join(part for _, part in sorted(found[doc])), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_empty_tables(spark):
    none = documents(spark, []).select("doc_id", "text")
    assert middle.training_texts(none).count() == loops.collapse_runs(none).count() == 0
    assert packing.pack_documents(none, tokenizer_file("word_bpe_49k.json").decode()).count() == 0
    assert bpe.encode_texts(none, tokenizer_file("byte_bpe_multi_50k.tiktoken")).count() == 0


def test_columns_may_have_odd_names(spark):
    texts = ["one text", None]
    kept = remove_repeats(documents(spark, texts), carried=["crawl date", "id"]).collect()
    assert sorted(bytes(row.kept) for row in kept) == [b"", b"one text"] and kept[0].carried["crawl date"] is None


def test_packs_of_texts_leave_nothing_behind():
    bpe._pack(["some words"], bpe.SPLIT_PATTERN, 4)
    gc.collect()
    gc.disable()
    try:
        bpe._pack(["some words", "and others"], bpe.SPLIT_PATTERN, 4)
        assert gc.collect() == 0
    finally:
        gc.enable()
