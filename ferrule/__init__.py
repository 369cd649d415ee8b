"""ferrule: encounter-data platform and business analytics as Spark DataFrame operators.

Subpackages:
  sources    -- readers for stored tables and raw CSV feeds
  functions  -- shared column expressions (rounding, calendars, text cleaning)
  operators  -- pure, lazy DataFrame -> DataFrame transformations, one module per domain
  plans      -- jobs with storage side effects and the named queries over a table folder
  streaming  -- Structured Streaming ingest and clickstream counting
"""

__version__ = "0.1.0"
