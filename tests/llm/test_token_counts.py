import os
import random

import pytest
from tokenizers import Tokenizer

from playbill.llm.token_counts import PART, Counter, MergeTable, token_count

SIGNS = "aaaabbe  \n\t '’<|>1٣½éß漢字​\u0085 \x1c😀\U00011de1\U0002ceb0st"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library_count(path):
    library = Tokenizer.from_file(path)
    return lambda texts: [len(e) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_counts_equal_the_library(path, library_count):
    draw = random.Random(5)
    texts = ["".join(draw.choice(SIGNS) for _ in range(draw.randrange(50))) for _ in range(5000)]
    texts += ["", " ", "<|endoftext|>", "a <|endoftext|>  b<|endoftext|>", "a" * 3001, " " * 999 + "x", "漢字" * 2000, "it's we'll"]
    assert Counter(MergeTable.load(path)).count(texts) == library_count(texts)


def test_very_long_texts_are_counted_whole(path, library_count, prose):
    long = prose(1, 3000) + "  "
    texts = [long * (2 * PART // len(long) + 1), "x" * 50_000, "end"]
    assert Counter(MergeTable.load(path)).count(texts) == library_count(texts)


def test_column_over_a_table(spark, path, library_count, prose):
    texts = [None, "", *[prose(i, 40) for i in range(30)], prose(3, 40)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens long")
    found = docs.select("doc_id", token_count(docs, "text", path).alias("found")).orderBy("doc_id").collect()
    assert [r["found"] for r in found] == library_count([t or "" for t in texts])
    assert docs.where("false").select(token_count(docs, "text", path)).collect() == []


def test_other_vocabularies_are_refused(path):
    with pytest.raises(ValueError):
        MergeTable.load(os.path.join(os.path.dirname(path), "word_bpe_49k.json"))
