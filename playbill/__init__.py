"""Spark-native warehouse load for student-theatre listings.

The package turns the operational tables of a listings site (shows, performance
ranges, credits, societies, venues, users and academic terms) into a validated
star schema, a flat anonymous table and CSV exports, and answers the analytical
questions that the star schema is built for.

Layout:

* ``sources``   - declared source schemas, readers and writers (Parquet, CSV).
* ``functions`` - column expressions: date repair, zone conversion, JSON list
  cleaning, price parsing, calendar attributes.
* ``operators`` - generic DataFrame operators that know nothing about theatre:
  dense surrogate keys, day expansion, interval assignment, JSON list
  unpacking, connected components.
* ``plans``     - the warehouse itself: extracts, dimensions, the fact, the
  flat star, quality checks, reports and the reload.
* ``streaming`` - Structured Streaming variants of the fact load.
"""

from playbill.plans.warehouse import Warehouse

__all__ = ["Warehouse"]
