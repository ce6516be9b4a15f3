import hashlib
import random
from collections import defaultdict

import numpy as np

from playbill.llm.conversations import ParentQueue, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, lane1 string"


def plain_trie(rows, turnless=()):
    """The trie with every prefix as a Python tuple."""
    turns = defaultdict(list, {c: [] for c in turnless})
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        turns[conv].append((role or "", text or ""))
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv, own in turns.items():
        for d in range(len(own) + 1):
            members[tuple(own[:d])].append(conv)
        ends[tuple(own)].append(conv)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    sums, found = {}, []
    for prefix in sorted(members, key=len, reverse=True):
        below = [sums[c] for c in children[prefix]]
        last = len(prefix[-1][1]) if prefix else 0
        saved = (len(members[prefix]) - 1) * last + sum(s for _, s in below)
        sums[prefix] = (sum(n for n, _ in below) or 1, saved)
        parent = min(members[prefix[:-1]]) if prefix else None
        joined = ",".join(map(str, sorted(ends[prefix])))
        found.append(
            (min(members[prefix]), len(prefix), parent, len(members[prefix]), len(below), *sums[prefix],
             hashlib.sha256(joined.encode()).hexdigest())
        )
    return sorted(found, key=str)


def trie(spark, rows, **settings):
    df = spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA)
    return sorted(map(tuple, prefix_trie(df, **settings).collect()), key=str)


def made_up_turns(seed, conversations=120):
    """Conversations that share many openings; the turns are made up for the test."""
    draw = random.Random(seed)
    rows = []
    for conv in range(conversations):
        for turn in range(draw.choice([1, 2, 3, 3, 12])):
            rows.append((conv * 3, turn or None, draw.choice(["user", None]), draw.choice(["hi", "why?", "é😀", None])))
    return rows


def test_trie_equals_plain_prefixes(spark):
    rows = made_up_turns(1)
    for members in (50_000, 20, 1):  # without a top besides the root, and with smaller and smaller shards
        assert trie(spark, rows, shard_members=members) == plain_trie(rows)


def test_one_opening_shared_by_all_and_copies(spark):
    rows = [(c, t, "system" if t == 0 else "user", "same" if t < 3 else str(c % 2)) for c in range(60) for t in range(5)]
    assert trie(spark, rows, shard_members=10) == plain_trie(rows)


def test_conversations_without_turns_belong_to_the_root(spark):
    named = spark.createDataFrame([(1,), (5,), (5,), (None,)], "conv_id long")
    rows = [(1, 0, "user", "hi"), (None, 0, "user", "nobody's turn")]
    assert trie(spark, rows, conversations=named) == plain_trie(rows[:1], turnless=[5])
    assert trie(spark, []) == []
    assert trie(spark, [], conversations=named) == plain_trie([], turnless=[1, 5])


def test_queue_gives_messages_back_in_order_also_from_disk():
    draw = np.random.default_rng(2)
    queue, sent = ParentQueue(2, queued=50), defaultdict(lambda: np.zeros(2, int))
    for _ in range(30):
        receivers, values = draw.integers(0, 100, 20), draw.integers(0, 9, (20, 2))
        queue.send(receivers, values)
        for r, v in zip(receivers, values):
            sent[r] = sent[r] + v
    assert len(queue.runs) > 5
    nodes = np.arange(0, 110, 3)  # messages to other numbers are for nobody here
    found = np.concatenate([queue.take(part) for part in np.array_split(nodes, 4)])
    assert (found == [sent[n] for n in nodes]).all()
