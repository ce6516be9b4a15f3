import random

import pytest
import xxhash

from playbill.llm.simhash import covering_masks, near_duplicates, similar_groups

SCHEMA = "doc_id long, text string, component string"


def components(prints, radius):
    """Smallest id that links of at most ``radius`` bits lead to, by comparing all pairs."""
    label = {i: i for i in prints}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i in prints:
        for j in prints:
            if i < j and ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= radius:
                a, b = sorted((root(i), root(j)))
                label[b] = a
    return {i: root(i) for i in prints}


def test_every_close_pair_shares_a_key():
    masks, draw = covering_masks(4), random.Random(1)
    assert len(masks) == 31
    for _ in range(20_000):
        differ = sum(1 << b for b in draw.sample(range(64), 4))
        assert any(not differ & m for m in masks)


@pytest.mark.parametrize("large", [20_000, 10])
def test_groups_equal_brute_force(spark, large):
    draw, prints = random.Random(2), {}
    for i in range(60):
        prints[i] = draw.getrandbits(64)
    for i in range(60, 400):  # near copies of a few, and chains of them
        prints[i] = prints[draw.choice([1, 1, 1, 2, i - 1])] ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(7)))
    rows = [(i, p - 2**64 if p >> 63 else p) for i, p in prints.items()]
    df = spark.createDataFrame([*rows, (None, 5), (9999, None)], "id long, print long")
    groups = {r["print"]: r["component"] for r in similar_groups(df, "id", "print", 4, large_bucket=large).collect()}
    assert {i: groups[p] for i, p in rows} == components(prints, 4)


def test_documents(spark, prose):
    base = prose(1, 400)
    texts = {1: base, 2: base.upper(), 3: base + " extra", 4: prose(2, 300), 5: None, 6: " \n", 7: "two words", 8: "x" * 50_000}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], SCHEMA)
    found = {r["doc_id"]: r for r in near_duplicates(docs).collect()}

    def plain(text):
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
        grams = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        h = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = {i: plain(t) for i, t in texts.items()}
    assert {i: r["fingerprint"] % 2**64 for i, r in found.items()} == prints
    assert {i: r["component_id"] for i, r in found.items()} == components(prints, 4)
    assert found[2]["component_id"] == 1 and found[6]["component_id"] == 5
    assert near_duplicates(docs.limit(0)).count() == 0
