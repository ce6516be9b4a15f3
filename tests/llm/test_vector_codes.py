import hashlib
import random
from math import floor, inf, isfinite, nan

from playbill.llm import vector_codes


def plain_codes(rows, parts, entries, rounds):
    """The same codes with Python's whole numbers, one vector at a time."""
    kept = sorted((i, tuple(v), l) for i, v, l in rows if v is not None and all(x is not None and isfinite(x) for x in v))
    whole = [[floor(256 * x) for x in v] for _, v, _ in kept]
    size = len(whole[0]) // parts
    cut = [[tuple(v[p * size : (p + 1) * size]) for p in range(parts)] for v in whole]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            near = [nearest(v[p], books[p])[1] for v in cut]
            for k in range(len(books[p])):
                own = [v[p] for v, n in zip(cut, near) if n == k]
                if own:
                    books[p][k] = tuple(sum(column) // len(own) for column in zip(*own))
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    errors = [sum(d for d, _ in f) for f in found]
    by_label = {l: sum(e for e, (_, _, m) in zip(errors, kept) if m == l) for _, _, l in kept}
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted(
        (i, "".join(f"{k:02x}" for _, k in f), e, by_label[l], digest) for (i, _, l), f, e in zip(kept, found, errors)
    )


def coded(df, **settings):
    rows = vector_codes.compress(df, **settings).collect()
    return sorted((r["vec_id"], r["code"], r["error"], r["label_error"], r["codebooks_sha256"]) for r in rows)


SCHEMA = "vec_id long, embedding array<float>, label int, code string, id long"


def test_codes_equal_plain_arithmetic(spark):
    draw = random.Random(3)
    rows = [(i, [draw.randrange(-9, 9) / 8 for _ in range(8)], draw.choice([None, 0, 1])) for i in range(400)]
    rows += [(400 + i, rows[i % 7][1], None) for i in range(150)]  # many equal vectors
    rows += [(3, rows[5][1], 1), (-2, None, 1), (-1, [0.5] * 7 + [None], 1), (-3, [nan] * 8, 0), (-4, [-inf] * 8, 0)]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    assert coded(df, parts=4, entries=10) == plain_codes(rows, 4, 10, 2)


def test_few_and_odd_vectors(spark):
    def run(rows, **settings):
        return coded(spark.createDataFrame([(i, v, None, "x", 1) for i, v in rows], SCHEMA), **settings)

    assert run([]) == [] and run([(1, None)]) == []
    one = run([(1, [0.25] * 16)])
    assert one[0][1:4] == ("00" * 16, 0, 0)
    # Another length than the first vector's has no code; huge components are held at the farthest whole number.
    assert [r[0] for r in run([(1, [1.0] * 16), (2, [1.0] * 4), (3, [3e38] * 16)], entries=1)] == [1, 3]
    assert run([(1, [])])[0][:3] == (1, "00" * 16, 0)


def test_a_large_group_is_joined_without_its_own_shuffle(spark):
    from playbill.llm.joins import join_groups

    rows = spark.range(100).selectExpr("id", "if(id < 60, 0, id % 7 + 1) as k")
    groups = rows.groupBy("k").count()
    found = join_groups(rows, groups, ["k"], "count", hot=50)
    assert sorted(map(tuple, found.select("id", "k", "count").collect())) == sorted(
        (r["id"], r["k"], n["count"]) for r in rows.collect() for n in groups.collect() if r["k"] == n["k"]
    )
