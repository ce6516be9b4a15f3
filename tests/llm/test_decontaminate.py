import re

from playbill.llm.decontaminate import find_leaks

SCHEMA = "doc_id long, text string, item string"


def words(text):
    return [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]


def grams(text, n):
    w = words(text)
    return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)}


def test_equals_brute_force(spark, prose):
    items = {i: prose(i, 8 + 5 * i) for i in range(12)} | {20: "Only three words", 21: None, 22: "", 23: "..."}
    docs = {i: prose(1000 + i, 50) for i in range(10)}
    docs[20] = f"{prose(50, 4000)}\n{items[3].upper()}! {prose(51, 3000)}"
    docs[21] = " ".join(words(items[9])[:-5])  # a large part, but not all
    docs[22] = " ".join(words(items[9])[: len(words(items[9])) // 2])
    docs[23] = f"here are only, three words; {items[0]} {items[1]}"
    docs |= {24: None, 25: "", 26: items[5], 27: items[5]}
    found = find_leaks(
        spark.createDataFrame([(i, t, "x") for i, t in docs.items()], SCHEMA),
        spark.createDataFrame(list(items.items()), "item_id long, text string"),
    )
    expected = {}
    for i, item in items.items():
        n = min(5, len(words(item)))
        own = grams(item, n) if n else set()
        for d, text in docs.items():
            if own and len(own & grams(text, n)) / len(own) >= 0.8:
                expected[d, i] = (len(own & grams(text, n)), len(own))
    assert {(r["doc_id"], r["item_id"]): (r["shared"], r["shingles"]) for r in found.collect()} == expected
    assert (20, 3) in expected and (23, 20) in expected and (22, 9) not in expected
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text", "")], SCHEMA)
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(docs, none).count() == 0
    assert find_leaks(docs.limit(0), spark.createDataFrame([(1, "a b")], "item_id long, text string")).count() == 0
