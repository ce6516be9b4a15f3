"""Declared schemas of the seven operational source tables.

Dates in ``performance_ranges`` are text because the source stores invalid
values such as ``0000-00-00`` and day ``00`` that no date type can hold; they are
parsed and repaired by :mod:`playbill.functions.dates`.
"""

from pyspark.sql import types as T

SHOW_LISTINGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("socs_list", T.StringType()),
    T.StructField("prices", T.StringType()),
    T.StructField("authorised", T.IntegerType()),
])

PERFORMANCE_RANGES = T.StructType([
    T.StructField("sid", T.LongType()),
    T.StructField("start_at", T.StringType()),
    T.StructField("repeat_until", T.StringType()),
    T.StructField("venue_id", T.LongType()),
    T.StructField("venue", T.StringType()),
])

SHOW_CREDITS = T.StructType([
    T.StructField("sid", T.LongType()),
    T.StructField("pid", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("order", T.IntegerType()),
])

SOCIETIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("shortname", T.StringType()),
    T.StructField("college", T.StringType()),
])

VENUES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("shortname", T.StringType()),
    T.StructField("college", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

SITE_USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("registered_at", T.TimestampNTZType()),
    T.StructField("last_login_at", T.TimestampNTZType()),
])

TERM_PERIODS = T.StructType([
    T.StructField("start_at", T.TimestampNTZType()),
    T.StructField("end_at", T.TimestampNTZType()),
    T.StructField("short_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("full_name", T.StringType()),
])

# Table name -> declared schema, for every source the load reads.
SOURCES = {
    "show_listings": SHOW_LISTINGS,
    "performance_ranges": PERFORMANCE_RANGES,
    "show_credits": SHOW_CREDITS,
    "societies": SOCIETIES,
    "venues": VENUES,
    "site_users": SITE_USERS,
    "term_periods": TERM_PERIODS,
}
