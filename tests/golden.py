"""A small hand-worked warehouse: every row is invented for the tests.

It exercises a clock change, an off-slot start, a day-zero end in a leap year,
the 2004 export cut-off, venue id 0, a zero start, a range reversed by the zone
shift, an unknown venue, an unpublished show and an orphan range.
"""

import datetime as dt

from playbill import Warehouse
from playbill.sources import schemas

SHOWS = [
    (1, "Hamlet", "Shakespeare", "drama", "[1,2]", "£5/£7", 1),
    (2, "Hamlet", " Shakespeare ", "0", "[2,null]", "FREE", 1),
    (3, "Revue", None, "comedy", '["X",99,"Y"]', "TBC", 1),
    (4, "Revue", "", "comedy", "[null]", "", 1),
    (5, "Hidden", "Nobody", "drama", "[1]", "£9", 0),
    (6, "revue", None, "comedy", '["1"]', "Suggested donation £3", 1),
]

RANGES = [
    (1, "2019-10-25 18:47:00", "2019-10-28", 1, None),
    (1, "2019-10-25 18:47:00", "2019-10-28", 1, "ignored"),
    (2, "2020-02-27 19:30:00", "2020-03-00", None, "Lawn"),
    (3, "2004-09-30 13:00:00", "2004-10-01", 2, None),
    (4, "2019-12-07 07:00:00", "2019-12-07", 0, "Hall"),
    (4, "0000-00-00 00:00:00", "2019-12-07", 1, None),
    (6, "2019-06-11 23:30:00", "2019-06-11", 1, None),
    (6, "2019-06-12 20:00:00", "2019-06-12", 77, None),
    (5, "2019-10-25 18:00:00", "2019-10-25", None, "Cellar"),
    (None, "2019-10-25 18:00:00", "2019-10-25", 1, None),
]

SOCIETIES = [(1, "Alpha Players", "Alpha", None), (2, "Beta Society", "Beta", "North")]

VENUES = [
    (1, "Main Theatre", "Main", None, "1 High St", 52.208451, 0.119876),
    (2, "Studio", None, "North", None, None, None),
]

CREDITS = [
    (1, 10, "cast", "Prince", 1),
    (1, 10, "cast", "Ghost", 2),
    (1, 11, "cast", "Ghost", 3),
    (1, 10, "prod", "Director", 1),
    (2, 12, "band", "Flute", 1),
    (2, 13, "Cast", "Extra", 1),
    (5, 10, "cast", "Lead", 1),
]

USERS = [
    (1, "a@dept.cam.ac.uk", dt.datetime(2018, 1, 1, 10), dt.datetime(2019, 1, 1, 23, 59)),
    (2, "b@cantab.net", dt.datetime(2018, 2, 1, 10), None),
    (3, None, None, None),
]

TERMS = [
    (dt.datetime(2019, 10, 1), dt.datetime(2019, 10, 27), "A", "Autumn A", "Autumn A 2019"),
    (dt.datetime(2019, 10, 27), dt.datetime(2019, 12, 7), "B", "Autumn B", "Autumn B 2019"),
]


def frames(spark, **overrides):
    rows = {
        "show_listings": SHOWS,
        "performance_ranges": RANGES,
        "societies": SOCIETIES,
        "venues": VENUES,
        "show_credits": CREDITS,
        "site_users": USERS,
        "term_periods": TERMS,
    }
    rows.update(overrides)
    return {name: spark.createDataFrame(data, schemas.SOURCES[name]) for name, data in rows.items()}


def warehouse(spark, **overrides) -> Warehouse:
    return Warehouse.from_frames(spark, **frames(spark, **overrides))


def write_sources(spark, directory, **overrides):
    """Writes the golden sources as ``<directory>/<table>.parquet``."""
    for name, df in frames(spark, **overrides).items():
        df.write.mode("overwrite").parquet(f"{directory}/{name}.parquet")
    return directory
