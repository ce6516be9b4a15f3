import hashlib
import os
import random

import numpy as np
import pytest

from playbill.llm.pieces import PieceEncoder, encode_decode

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def encoder():
    with open(MODEL, "rb") as file:
        return PieceEncoder(file.read())


def odd_texts():
    draw = random.Random(5)
    texts = ["", " ", "a ", " a", "\n\n", "▁x▁▁y", "<s> </s> <unk>", "<0x41>", "日本 🎉", "x\x00y", "a" * 300, " " * 50 + "b"]
    return texts + ["".join(draw.choice("the in a  \n▁é日<s>/0.") for _ in range(draw.randrange(40))) for _ in range(800)]


def test_same_ids_as_the_library(encoder):
    texts = odd_texts()
    for text, coded in zip(texts, encoder.encode_all(texts)):
        assert np.frombuffer(coded, "<u4").tolist() == encoder.library.encode(text, add_bos=True, add_eos=True), repr(text)
    assert encoder.corrected == 0


def test_both_agendas_merge_alike(encoder):
    for text in odd_texts():
        if text:
            assert encoder._merge_short(text) == encoder._merge_long(text)


def test_column(spark, encoder):
    texts = [*odd_texts()[:50], None]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    rows = docs.select("doc_id", encode_decode(docs, "text", MODEL, keep_ids=True).alias("c")).select("doc_id", "c.*").collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = encoder.library.encode(texts[row["doc_id"]] or "", add_bos=True, add_eos=True)
        assert row["ids"] == ids and row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(encoder.library.decode(ids).encode()).hexdigest()
