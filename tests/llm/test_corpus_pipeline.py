"""The text pipeline and its stages on small made-up rows."""

import random

import corpus_pipeline


def test_texts_in_other_languages_are_dropped(spark):
    # Made-up texts of a few real words.
    spoken = {"en": "the house and water of this old town is where people like their bread".split()}
    spoken["de"] = "das haus und wasser dieser alten stadt ist wo leute ihr brot gern essen".split()
    rows = [(i, " ".join(random.Random(i).choices(spoken[lang], k=40)), lang) for i, lang in enumerate(["en", "de"] * 20)]
    rows += [(50, "все люди рождаются свободными и равными", None), (51, "kaikki ihmiset syntyvät vapaina", None), (52, "12 !", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(row.doc_id for row in kept.collect()) == list(range(40))


def test_cut_repeats_leaves_other_characters_alone(spark):
    # Made-up texts with a replacement character, as in badly decoded pages. The passage is "\u00e9" and "\u0129" by its
    # first byte and "\u00e9" and "\u00e8" by its last one: they share a byte with each other.
    passage = "".join(random.Random(1).choices("abcdefgh ", k=300))
    texts = [f"a\ufffd\u00e9{passage}\u00e9 one\ufffd", f"b\u0129{passage}\u00e8 two", "c\ufffd"]
    docs = spark.createDataFrame([(i, text, "web", len(text)) for i, text in enumerate(texts)], "doc_id long, text string, source string, n_chars long")
    found = {row.doc_id: (row.text, row.n_chars) for row in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert found == {0: ("a\ufffd one\ufffd", 7), 1: ("b two", 5), 2: ("c\ufffd", 2)}


def test_whole_pipeline(spark, tmp_path):
    # Made-up texts of a few real words: every document differs, but for a near copy, a benchmark item and a repeated passage.
    words = [f"{a}{b}" for a in "house water town bread people street".split() for b in ("", "s", "ing", "er", "ed", "ly")]

    def text(seed, n=80):
        return " ".join(random.Random(seed).choices(words, k=n))

    passage, item = text(100, 60), text(101, 20)
    texts = [text(i) for i in range(12)]
    texts[3] = texts[2] + " more"
    texts[5] += " " + item
    texts[6], texts[7] = texts[6] + " " + passage, passage + " " + texts[7]
    rows = [(i, text, "en", "web", len(text), None) for i, text in enumerate(texts)] + [(i, text, None, None, None, None) for i, text in ((20, None), (21, ""), (22, "12 !"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, `crawl date` date")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, item), (1, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for stage, gone in ((corpus_pipeline.keep_one_of_each, {3}), (corpus_pipeline.drop_leaks, {5})):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        assert {row.doc_id for row in kept.collect()} == {row[0] for row in rows} - gone
    found = {row.doc_id: row for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == set(range(12)) - {3, 5}
    assert found[6].n_tokens < found[0].n_tokens * 1.3  # the passage is gone
    assert all(len(row.token_ids) == 4 * row.n_tokens > 0 for row in found.values())
