"""statpanel: economic and social indicator jobs on Spark.

The package turns the raw inputs of a statistics office (loaded CSV extracts,
price panels, decoded workbook cells, scraped quotes and pages, survey sheet
rows and statement texts) into clean lake tables and indicator marts:
monthly, yearly and year-to-date changes, deflated values, weighted indices,
compounded rates, shares, rankings and bulletins.

Layout:

* ``functions``  - Column -> Column helpers (locale numbers, Spanish dates,
  labels, decimal cutting, text keys).
* ``operators``  - DataFrame -> DataFrame building blocks (period changes,
  grids, joins, aggregates, load policies).
* ``sources``    - table readers with explicit schemas, CSV extracts, HTML
  tables, statements and ragged rows.
* ``plans``      - the indicator jobs, one function per published table.
* ``streaming``  - incremental ingestion with Structured Streaming.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run in Python workers (pandas UDFs, grouped
# and partition maps) are shipped by value, so executors need no copy of the
# package on their path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
