"""tillroll: a retail invoice-line warehouse built as Spark DataFrame jobs.

Raw invoice lines arrive from differently shaped sources (a daily export and
two history files).  The library conforms, cleans and deduplicates them,
quarantines invalid lines, gates the batch on data-quality checks and loads
a star schema idempotently with an audit trail.  Business reports, source
profiling and a streaming variant of the daily ingest run over the same
building blocks.

Sub-packages:

* ``sources``   -- readers for raw tables and CSV dialects, staging, JDBC.
* ``functions`` -- column expressions (parsing, normalising, money, keys).
* ``operators`` -- generic DataFrame operators: keep-first-per-key,
  type-1 merge, stable surrogate ids, rule checks, column profiling.
* ``plans``     -- the retail jobs built from those pieces.
* ``streaming`` -- Structured Streaming versions of the daily ingest.
"""

__version__ = "0.1.0"
