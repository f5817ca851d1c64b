"""starmart: an arrivals warehouse built on Spark DataFrames.

Raw arrival records, a code-description file, airport listings, city
demographics and city temperature readings are cleaned into one fact table
and four dimensions, checked, written as Parquet, and analysed.

Subpackages:

- ``functions``: column expressions (dates, text pieces, numbers, geography).
- ``sources``: readers for the raw inputs and the code-description file.
- ``operators``: reusable DataFrame -> DataFrame steps (dedup, pivots, keys,
  lookups, geographic joins, sketches, quality checks, sinks).
- ``plans``: the warehouse tables, the build, and the reports and analyses.
- ``streaming``: continuous versions of the fact table and arrival counts.
"""

__version__ = "0.1.0"
