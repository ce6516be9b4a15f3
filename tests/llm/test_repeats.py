from collections import defaultdict

from playbill.llm.repeats import repeated_passages

SCHEMA = "doc_id long, text string, twin_id long"


def shared_words(texts, passage):
    """Word positions of each text inside a window of ``passage`` words that another text has too."""
    owners = defaultdict(set)
    split = {i: (t or "").lower().split() for i, t in texts.items()}
    for i, words in split.items():
        for at in range(len(words) - passage + 1):
            owners[tuple(words[at : at + passage])].add(i)
    out = defaultdict(set)
    for i, words in split.items():
        for at in range(len(words) - passage + 1):
            if len(owners[tuple(words[at : at + passage])]) > 1:
                out[i].update(range(at, at + passage))
    return dict(out)


def found_words(docs, within=False):
    """Word positions of each document inside the passages it shares, or repeats itself."""
    found = defaultdict(set)
    for row in repeated_passages(docs).where(f"within_document = {within}").collect():
        assert row["words"] == row["until_word"] - row["first_word"] >= 50
        assert (row["twin_id"] == row["doc_id"]) == within
        found[row["doc_id"]].update(range(row["first_word"], row["until_word"]))
    return dict(found)


def test_equals_brute_force(spark, prose):
    common, line = prose(1, 51), prose(2, 120)
    texts = {i: prose(100 + i, 30 + 7 * i) for i in range(40)}
    for i in range(0, 40, 3):
        texts[i] = f"{texts[i]}\n{common.upper()}\t{prose(500 + i, 20)}"
    for i in range(0, 40, 7):
        texts[i] = f"{line} {texts[i]}"
    texts |= {50: texts[3], 51: texts[3], 52: None, 53: "", 54: prose(2, 49), 55: "la " * 200, 56: "la " * 90, 57: prose(9, 3000)}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], SCHEMA).repartition(5)
    assert found_words(docs) == shared_words(texts, 50)


def test_phrase_in_many_documents_hides_no_passage(spark, prose):
    texts = {}
    for k in range(12):
        passage = prose(k, 52)
        end = " ".join(passage.split()[-30:])
        for i in range(14):
            own = prose(1000 + 20 * k + i, 60)
            texts[20 * k + i] = f"{own} {passage if i in (3, 9) else end} {own[::-1]}"
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], SCHEMA)
    wanted = shared_words(texts, 50)
    assert len(wanted) == 24
    assert found_words(docs) == wanted


def test_passages_across_small_batches(spark, prose):
    line = prose(1, 70)
    texts = {i: f"{prose(100 + i, 40)} {line} {prose(200 + i, 40)}" for i in range(30)}
    texts |= {i: f"{'la ' * i} {prose(3, 40)}" for i in range(30, 130, 9)}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], SCHEMA)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        assert found_words(docs) == shared_words(texts, 50)
    finally:
        spark.conf.set(size, before)


def test_runs_of_different_words_are_not_shared(spark):
    docs = spark.createDataFrame([(i, f"w{i} " * 60, 0) for i in range(1000)], SCHEMA)
    assert found_words(docs) == {}


def test_repeats_within_a_document(spark, prose):
    block, line = prose(1, 30), prose(2, 50)
    texts = {
        1: f"{prose(3, 20)} {block} {block} {block} {prose(4, 9)}",
        2: f"{line} {prose(5, 70)} {line.upper()}",
        3: f"{line} {prose(6, 70)}",
        4: "la " * 50,
        5: "la " * 51,
        6: None,
        7: prose(7, 400),
    }
    wanted = {1: set(range(20, 110)), 2: {*range(50), *range(120, 170)}, 5: set(range(51))}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], SCHEMA).coalesce(1)
    assert found_words(docs, within=True) == wanted


def test_no_task_reads_all_suffixes(spark, prose):
    docs = spark.createDataFrame([(i, prose(i % 5, 60), 0) for i in range(10)], SCHEMA)
    plan = repeated_passages(docs)._jdf.queryExecution().toString()
    assert "Coalesce 1" not in plan and "SinglePartition" not in plan


def test_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
