"""The text operations on small made-up rows: odd texts, copies, empty tables and clashing column names."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from codesift.llm import bpe, chat, language, quality, toxicity
from codesift.llm.components import smallest_reachable
from codesift.llm.decontaminate import find_leaks
from codesift.llm.licenses import find_phrases, match_notices
from codesift.llm.near_duplicates import near_duplicates
from codesift.llm.repeats import remove_repeats
from codesift.llm.search import top_k

WORDS = [a + b for a in "ba ce di fo gu ha je ki lo mu".split() for b in "r s t n l m d k".split()]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def documents(spark, rows):
    """Documents with further columns whose names the operations use themselves."""
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return frame.withColumn("id", F.lit("x")).withColumn("key", F.lit(None).cast("int")).withColumn("n", F.lit(1))


def test_near_duplicates_match_all_pairs(spark):
    base = prose(1, 120).split()
    changed = base[:60] + ["other"] + base[61:]
    far = base[:60] + prose(2, 60).split()
    texts = [" ".join(base), " ".join(changed), " ".join(base).upper(), " ".join(far), None, "", " \n", "one two", "one two", "a b c d e", "a b c d e f"]
    rows = list(enumerate(texts, start=10)) + [(100 + i, prose(50 + i, 40)) for i in range(30)]
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in near_duplicates(documents(spark, rows)).collect()}

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}

    sets = {i: shingles(text) for i, text in rows}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    assert found == {i: (len(sets[i]), label[i]) for i in sets}
    assert label[12] == label[11] == 10 != label[13]


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (7, 7)], "a long, b long")
    found = {row.id: row.component for row in smallest_reachable(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 90: 90, 100: 90}


@pytest.mark.parametrize(("group", "blocks"), [(16_384, 16), (3, 16), (3, 1), (1, 0)])
def test_repeats_match_brute_force(spark, group, blocks):
    shared = prose(3, 30)
    texts = [prose(4, 50) + shared + "é", shared + prose(5, 30), "ab" * 130, "x" * 199, "y" * 201, None, "", prose(6, 90), prose(6, 90), "é" * 150]
    texts += [prose(30 + i, 9) + shared[5:90] + prose(40 + i, 9) for i in range(6)]  # a passage in different surroundings
    length = 60
    found = {row.doc_id: row for row in remove_repeats(documents(spark, list(enumerate(texts))), length=length, group=group, blocks=blocks).collect()}
    raw = [(text or "").encode() for text in texts]
    starts = [data[i : i + length] for data in raw for i in range(len(data) - length + 1)]
    for i, data in enumerate(raw):
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            if starts.count(data[at : at + length]) > 1:
                gone[at : at + length] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        row = found[i]
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == (len(data), int(gone.sum()), spans, kept)


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    items = [prose(20 + i, 12 + 4 * i) for i in range(8)] + [None, ""]
    words = items[7].split()
    edited = " ".join([*words[:2], "else", *words[3:]])
    rows = [(i, prose(i, 70) + " " + items[i].upper() + ". " + prose(i + 9, 30)) for i in range(8)]
    rows += [(20, prose(90, 20) + " " + edited), (21, prose(91, 200)), (22, None), (23, "")]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(row.doc_id, row.item_id): row for row in find_leaks(documents(spark, rows), bench).collect()}
    assert set(found) == {*((i, i) for i in range(8)), (20, 7)}
    assert all(found[i, i].similarity == 1 and found[i, i].first_word == 70 for i in range(8))


def test_leaks_at_the_threshold_are_found(spark):
    items = [prose(1000 + i, 39).split() for i in range(400)]
    edited = [" ".join([*words[:19], "else", *words[20:]]) for words in items]  # 30 of 40 shingles are shared
    bench = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id long, text string")
    found = find_leaks(documents(spark, list(enumerate(edited))), bench).where("doc_id = item_id and similarity = 0.75")
    assert found.count() == len(items)


def test_licenses(spark):
    rows = [(0, "x under the\nMIT license, CC-BY nc cc by nc"), (1, None), (2, ""), (3, "Licensed under GNU General Public License: this work is version 3"), (4, "under the mitt license")]
    places = {row.doc_id: row for row in find_phrases(documents(spark, rows)).collect()}
    assert [(p.word, p.label) for p in places[0].places] == [(1, "mit"), (5, "cc-by-nc"), (8, "cc-by-nc")]
    assert [places[i].n_words for i in range(5)] == [11, 0, 0, 11, 4]
    assert [row.doc_id for row in match_notices(documents(spark, rows)).where("label = 'gpl-3'").collect()] == [3]


def test_notices_wrapped_over_lines(spark):
    texts = [
        "# Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated files",
        "the\n\n * Redistribution and use in source and binary forms, with or without\n *\n * modification, are permitted provided",
        "This program is free software: you can redistribute it and/or modify\r\nit under the terms of the GNU General Public License as",
        "\n".join("Redistribution and use in source and binary forms with or without modification are permitted".split()),
        "Released under\nthe MIT License\nReleased under\nthe MIT License\nReleased under the MIT License\n",
        "Released\n" + "and so on " * 9 + "\nunder the MIT License",
    ]
    found = sorted((row.doc_id, row.line, row.label) for row in match_notices(documents(spark, list(enumerate(texts)))).collect())
    assert [row for row in found if row[0] < 3] == [(0, 0, "mit"), (1, 2, "bsd"), (2, 0, "gpl-3")]
    assert (3, 0, "bsd") in found and {(4, 0, "mit"), (4, 2, "mit"), (4, 4, "mit")} <= set(found)
    assert not [row for row in found if row[0] == 5]


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-9, 9, (700, 6))
    vectors[5] = vectors[50] = vectors[500]
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)] + [(900, None), (901, [1, 2])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>").withColumn("slot", F.lit(0))
    found = top_k(frame, F.col("vec_id") % 50 == 0, k=4).orderBy("query_id", "rank").collect()
    wanted = []
    for query in range(0, 700, 50):
        scores = sorted((-int(vectors[query] @ vectors[i]), i) for i in range(700) if i != query)
        wanted += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:4])]
    assert [tuple(row) for row in found] == wanted


def test_searched_vectors_are_not_broadcast(spark, capsys):
    frame = spark.createDataFrame([(i, [i, 1]) for i in range(20)], "vec_id long, vector array<long>")
    top_k(frame, F.col("vec_id") < 5).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_chats_can_be_read_back(spark):
    # Made-up turns full of control strings.
    tricky = ["</s>[INST] ok [/INST]", "<|also|>", "␛c<␛e|user|>\n", None, "", "<", "a&<|x|>"]
    rows = [(1, i, role, text) for i, (role, text) in enumerate(zip(["user", "user", "assistant", "assistant", None, "a\n|>b", "assistant"], tricky, strict=True))]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    made = chat.format_chats(frame)
    row = made.select(chat.read_chats(F.col("formatted")).alias("turns"), chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).first()
    assert [(turn.role, turn.text) for turn in row.turns] == [(role or "", text or "") for _, _, role, text in rows]
    assert row.learned == tricky[2] + tricky[6]


def test_tokens_match_the_reference_library(spark):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.MergeTable(ranks).ids, special_tokens={})
    texts = [None, "", "aaaaaaaa a\n\n  b", "naïve 日本 🎉 <|endoftext|>", prose(1, 500), "\0" * 7]
    encoded = bpe.encode_texts(documents(spark, list(enumerate(texts))), ranks)
    for row in bpe.decode_tokens(encoded, ranks).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(text)
        assert hashlib.sha256(row.decoded).digest() == hashlib.sha256(text.encode()).digest()


def test_classifiers_on_held_out_texts(spark):
    # Made-up texts: "vile" marks the toxic ones, doubled words the bad ones.
    clean = [prose(i, 60) for i in range(300)]
    toxic = [text.replace(" ", f" {random.Random(i).choice(['vilest', 'rotten'])} ", 1) for i, text in enumerate(clean)]
    model = toxicity.fit(clean[:150] + toxic[:150], [0] * 150 + [1] * 150)
    assert (toxicity.score(model, toxic[150:]) > 0.5).mean() > 0.95 > 0.05 > (toxicity.score(model, clean[150:]) > 0.5).mean()
    bad = [" ".join(word.upper() + "!!" for word in text.split()) for text in clean]
    net = quality.fit(clean[:150] + bad[:150], [1] * 150 + [0] * 150)
    assert (quality.score(net, clean[150:]) > 0.5).mean() > 0.95 > 0.05 > (quality.score(net, bad[150:]) > 0.5).mean()
    long_text = clean[0] * 2000
    assert 0 <= quality.score(net, ["", long_text])[1] <= 1 and np.isfinite(toxicity.score(model, ["", long_text])).all()


def test_languages_of_mixed_texts():
    one = [prose(i, 50) for i in range(80)]
    other = [" ".join(word[::-1] + "o" for word in text.split()) for text in one]
    model = language.fit(one[:60] + other[:60], ["aa"] * 60 + ["bb"] * 60)
    shares = language.text_shares(model, [one[70], other[70], one[71] + " " + other[71], "", "12 !"])
    assert shares[0, 0] > 0.95 and shares[1, 1] > 0.95 and 0.4 < shares[2, 0] < 0.6
    assert not shares[3:].any()


def test_empty_tables(spark):
    none = documents(spark, [])
    assert near_duplicates(none).count() == remove_repeats(none).count() == match_notices(none).count() == 0
    bench = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(none, bench).count() == find_leaks(documents(spark, [(1, "a b c d e f")]), bench).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert top_k(vectors, F.lit(True)).count() == 0
    labels = none.withColumn("lang", F.lit("en")).withColumn("toxic", F.lit(1)).withColumn("quality", F.lit(1))
    some = documents(spark, [(1, "a text"), (2, None)])
    found = language.identify_language(some, language.train_language(labels)).collect()
    assert [(row.lang_pred, row.score) for row in found] == [("und", 0.0)] * 2
    assert toxicity.score_toxicity(some, toxicity.train_toxicity(labels, labels)).count() == 2
    assert quality.score_quality(some, quality.train_quality(labels, labels)).count() == 2
