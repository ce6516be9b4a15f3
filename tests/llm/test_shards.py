import zlib
from collections import defaultdict

from playbill.llm.shards import assign_shards, rebalance

SCHEMA = "doc_id long, text string, shard string"


def test_balanced_and_gapless(spark, scratch_dir, prose):
    rows = [(i, prose(i, 1 + i % 90), "x") for i in range(1500)] + [(None, None, ""), (7, "", ""), (7, "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = assign_shards(docs, "doc_id", "text", f"{scratch_dir}/map").collect()
    assert len(found) == len(rows)
    sizes, places = defaultdict(int), defaultdict(list)
    for row in found:
        sizes[row["shard"]] += row["size"]
        places[row["shard"]].append(row["slot"])
    assert sorted(sizes) == list(range(8))
    assert max(sizes.values()) - min(sizes.values()) < 0.01 * sum(sizes.values()) / 8
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    texts = {r[0]: r[1] for r in rows[:1500]}
    row = next(r for r in found if r["doc_id"] == 40)
    assert (row["size"], row["text_crc32"]) == (len(texts[40]) + 1, zlib.crc32(texts[40].encode()))

    # The same records again: the stored map fits, so nothing moves and no version is added.
    again = assign_shards(docs, "doc_id", "text", f"{scratch_dir}/map").collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    # A few more records move few slots and never change a record's own slot.
    grown = docs.union(spark.createDataFrame([(5000 + i, prose(i, 200), "") for i in range(60)], SCHEMA))
    later = {(r["doc_id"], r["text_crc32"]): r for r in assign_shards(grown, "doc_id", "text", f"{scratch_dir}/map").collect()}
    before = {(r["doc_id"], r["text_crc32"]): r for r in found}
    assert all(later[k]["virtual_slot"] == r["virtual_slot"] for k, r in before.items())
    assert sum(later[k]["shard"] != r["shard"] for k, r in before.items()) < 0.35 * len(before)


def test_rebalance_keeps_a_balanced_map():
    loads, held = {s: 10 for s in range(64)}, {s: s % 8 for s in range(64)}
    assert rebalance(loads, held, 8) == held


def test_empty_table(spark, scratch_dir):
    assert assign_shards(spark.createDataFrame([], SCHEMA), "doc_id", "text", f"{scratch_dir}/map").count() == 0
