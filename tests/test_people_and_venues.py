"""The participation fact and the venue suggestions against brute force."""

import re
from collections import defaultdict

import pytest

from playbill import Warehouse
from playbill.plans import curation as V
from playbill.plans import people as H

from tests import golden


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def w(request, spark, data_dir):
    return Warehouse(spark, f"{data_dir}/{request.param}")


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _normal(text):
    return re.sub(r"[ \t\r\n]+", " ", text.lower()).strip(" ")


def test_participations_match_the_credits(w):
    rows = H.fact_participations(w).collect()
    credits, roles = set(), defaultdict(set)
    for c in w.extract_credits.collect():
        if c.ParticipantType in ("cast", "prod", "band") and c.ParticipantId is not None:
            credits.add((c.ShowId, c.ParticipantId, c.ParticipantType))
            if c.ParticipantRoleRaw is not None:
                roles[c.ShowId, c.ParticipantId, c.ParticipantType].add(c.ParticipantRoleRaw)
    assert len(rows) == len(credits)
    keys = {r.ParticipantKey for r in rows}
    assert keys == set(range(1, len({p for _, p, _ in credits}) + 1))

    # Keys are a relabelling of people: each key has exactly one person's shows, types and role counts.
    def profiles(triples):
        out = defaultdict(list)
        for person, *what in triples:
            out[person].append(tuple(what))
        return sorted(sorted(p) for p in out.values())

    want = profiles((p, s, t, len(roles[s, p, t])) for s, p, t in credits)
    assert profiles((r.ParticipantKey, r.ShowId, r.ParticipantType, r.Roles) for r in rows) == want

    days = defaultdict(list)
    for d in w.performance_days.collect():
        days[d.ShowId].append(d.PerformanceDateKey)
    for r in rows:
        own = days[r.ShowId]
        assert (r.Performances, r.FirstDateKey, r.LastDateKey) == (
            len(own), min(own, default=None), max(own, default=None))


def test_participant_keys_are_dealt_anew(w):
    def of_first_show(rows):
        return sorted((r.ShowId, r.ParticipantKey) for r in rows)

    assert of_first_show(H.fact_participations(w).collect()) != of_first_show(H.fact_participations(w).collect())


def test_venue_candidates_match_every_comparison(w):
    names = [(v.id, _normal(n)) for v in w.venues.collect() for n in (v.name, v.shortname) if n and _normal(n)]
    got = V.venue_candidates(w).collect()
    typed = defaultdict(set)
    for r in w.clean_ranges.collect():
        if r.VenueNameRaw is not None and _normal(r.VenueNameRaw):
            typed[_normal(r.VenueNameRaw)].add((r.VenueNameRaw, r.ShowId))
    assert {r.TypedName: (r.Spellings, r.Shows) for r in got} == {
        t: (len({n for n, _ in u}), len({s for _, s in u})) for t, u in typed.items()}
    for r in got[:40]:
        assert (r.EditDistance, r.NearestVenueId) == min((_distance(r.TypedName, n), i) for i, n in names), r.TypedName


def test_venue_candidates_without_curated_names(spark):
    # Made-up venues whose names are missing or blank.
    blank = [(1, None, " ", None, None, None, None)]
    got = V.venue_candidates(golden.warehouse(spark, venues=blank)).collect()
    assert [(r.TypedName, r.NearestVenueId, r.EditDistance) for r in got] == [("lawn", None, None)]
