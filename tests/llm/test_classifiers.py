import random
import zlib

from pyspark.sql import functions as F

from playbill.llm.language import language_of, learn_languages
from playbill.llm.quality import learn_quality, quality_score
from playbill.llm.samples import held_out, labelled_sample

SCHEMA = "doc_id long, text string, lang string, score string"
# Made-up word endings stand for languages.
ENDINGS = {"aa": ("ung", "heit", "lich"), "bb": ("tion", "ness", "ing"), "cc": ("eaux", "ette", "oir")}


def in_fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def sentence(draw, lang, words):
    return " ".join("".join(draw.choice("bdfglmr") + draw.choice("aeiou") for _ in range(2)) + draw.choice(ENDINGS[lang]) for _ in range(words))


def test_languages_on_held_out_rows(spark):
    draw = random.Random(6)
    rows = [(i, sentence(draw, lang, 30), lang, "") for i in range(300) for lang in [draw.choice(list(ENDINGS))]]
    rows += [(1000, None, "aa", ""), (1001, "", "aa", ""), (1002, "123 !? 5", "bb", ""), (1005, "7 ½ ²", "bb", ""), (1003, rows[0][1], None, "")]
    rows.append((1004, sentence(draw, "aa", 10) + ". " + sentence(draw, "cc", 25), "cc", ""))
    docs = spark.createDataFrame(rows, SCHEMA)
    model = learn_languages(docs)
    assert model.labels == ("aa", "bb", "cc")
    found = docs.select("doc_id", "lang", held_out("doc_id").alias("held"), language_of(docs, "text", model).alias("f"))
    found = {r["doc_id"]: r for r in found.collect()}
    measured = [r for i, r in found.items() if i < 1000 and r["held"]]
    assert len(measured) > 30 and sum(r["f"]["lang"] == r["lang"] for r in measured) / len(measured) > 0.97
    assert all(0 <= r["f"]["score"] <= 1 for r in found.values())
    assert [found[i]["f"]["lang"] for i in (1000, 1001, 1002, 1005)] == ["und"] * 4
    assert found[1003]["f"]["lang"] == rows[0][2]
    mixed = found[1004]["f"]
    assert mixed["lang"] == "cc" and abs(mixed["words"]["aa"] - 10) <= 2 and abs(mixed["words"]["cc"] - 25) <= 2


def test_languages_without_labels(spark):
    docs = spark.createDataFrame([(1, "some words", None, "")], SCHEMA)
    assert docs.select(language_of(docs, "text", learn_languages(docs)).alias("f")).first()["f"]["lang"] == "und"
    assert learn_languages(docs.limit(0)).labels == ()


def test_labels_with_only_long_texts_are_learned(spark):
    draw = random.Random(7)
    rows = [(i, sentence(draw, "aa", 30), "aa", "") for i in range(60)]
    rows += [(i, sentence(draw, "bb", 3000), "bb", "") for i in range(60, 75)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert docs.where("lang = 'bb' and length(text) <= 20000").count() == 0
    model = learn_languages(docs)
    assert model.labels == ("aa", "bb")
    new = spark.createDataFrame([(1, sentence(draw, "bb", 30), None, "")], SCHEMA)
    assert new.select(language_of(new, "text", model).alias("f")).first()["f"]["lang"] == "bb"
    sample = labelled_sample(docs, "doc_id", "text", "lang", 100, 20_000).to_pylist()
    learned = [r for r in rows if not in_fold(r[0])]
    assert sorted((r["text"], r["label"]) for r in sample) == sorted((r[1], r[2]) for r in learned)
    # The bound on characters takes rows away, never parts of texts: the shortest long ones stay.
    few = labelled_sample(docs, "doc_id", "text", "lang", 5, 20_000).to_pylist()
    long = sorted((r[1] for r in learned if r[2] == "bb"), key=len)
    kept = [r["text"] for r in few if r["label"] == "bb"]
    assert set(kept) == set(long[: len(kept)]) and 0 < sum(map(len, kept)) <= 100_000
    assert sum(r["label"] == "aa" for r in few) == 5


def test_sample_with_labels_of_its_own_shuffles_no_other_text(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(50)] + [(3, "again"), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(4, 0)], "doc_id long, good int")
    sample = labelled_sample(docs, "doc_id", "text", "good", 100, 20_000, labels=labels).to_pylist()
    want = [f"text {i}" for i in range(40) if not in_fold(i)] + ["again"] * (not in_fold(3))
    assert sorted(r["text"] for r in sample) == sorted(want)


def test_quality_on_held_out_rows(spark):
    draw = random.Random(8)
    rows, labels = [], []
    for i in range(500):
        good = draw.random() < 0.7
        text = sentence(draw, "bb", 40)
        rows.append((i, text if good else text.replace(" ", "%% "), "bb", ""))
        labels.append((i, int(good)))
    rows += [(1000, None, "", ""), (1001, "", "", ""), (1002, "word " * 100_000, "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    table = spark.createDataFrame([*labels, (1000, 1), (1001, None), (5000, 0)], "doc_id long, quality int")
    model = learn_quality(docs, table)
    scored = docs.select("doc_id", held_out("doc_id").alias("held"), quality_score(docs, "text", model).alias("s")).collect()
    assert len(scored) == len(rows) and all(0 <= r["s"] <= 1 for r in scored)
    gold = dict(labels)
    measured = [(r["s"] >= 0.3) == gold[r["doc_id"]] for r in scored if r["held"] and r["doc_id"] in gold]
    assert len(measured) > 60 and sum(measured) / len(measured) > 0.95


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "some words", "", "")], SCHEMA)
    model = learn_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert 0 <= docs.select(quality_score(docs, "text", model).alias("s")).first()["s"] <= 1
    assert docs.limit(0).select(F.col("doc_id"), quality_score(docs, "text", model)).count() == 0
