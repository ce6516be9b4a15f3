import random
import zlib

import corpus_pipeline

KEY = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"  # made up for this test


def test_stages_take_effect(spark, scratch_dir, prose):
    item = prose(900, 20)
    texts = {i: prose(i, 60) for i in range(20)}
    texts |= {30: texts[4], 31: f"{prose(31, 50)} {item} {prose(32, 50)}", 32: f"{prose(33, 40)} token={KEY} end", 33: None, 34: "12 ?"}
    rows = [(i, t, "xx", "s", len(t or ""), "mine") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, found string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch_dir).checkpoint()
        assert kept.columns == docs.columns, name
    rows = {r["doc_id"]: r for r in kept.collect()}
    assert set(rows) == {*range(20), 32}
    assert "[secret]" in rows[32]["text"] and KEY not in rows[32]["text"]
    assert rows[32]["n_chars"] == len(rows[32]["text"])
    final = corpus_pipeline.run(spark, scratch_dir)
    assert {r["doc_id"] for r in final.collect()} == set(rows) and "ids" in final.columns


def test_texts_without_letters_go_even_without_labels(spark, scratch_dir):
    texts = ["some words", None, "", "12 ?_", "число", "7 ½", "²"]
    rows = [(i, t, lang) for lang in (None, "xx") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for part in (docs.where("lang is null"), docs.where("lang = 'xx'")):
        kept = corpus_pipeline.keep_languages(spark, part, scratch_dir)
        assert {r["doc_id"] for r in kept.collect()} == {0, 4}


def test_language_model_decides_what_stays_and_names_its_language(spark, scratch_dir):
    # Five made-up languages of one letter group each; text of other letters is in none of them.
    groups = ["abc", "def", "ghi", "jkl", "mno"]
    draw = random.Random(4)

    def text(letters, words=40):
        return " ".join("".join(draw.choice(letters) for _ in range(5)) for _ in range(words))

    rows = [(i, text(groups[i % 5]), groups[i % 5]) for i in range(200)]
    unlearned = [i for i in range(900, 1000) if zlib.crc32(str(i).encode()) % 5 == 0]
    rows += [(unlearned[0], text("abc"), None), (unlearned[1], text("abc"), "def"), (unlearned[2], text("уфхцч"), "abc")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r["doc_id"]: r["lang"] for r in corpus_pipeline.keep_languages(spark, docs, scratch_dir).collect()}
    assert kept == {**{i: groups[i % 5] for i in range(200)}, unlearned[0]: "abc", unlearned[1]: "abc"}


def test_stages_take_an_empty_table(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    spark.createDataFrame([(1, "a b c d e f g")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, scratch_dir).count() == 0, name
