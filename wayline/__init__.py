"""wayline: trip, telemetry and activity analytics on Spark DataFrames.

The package turns bike-share exports, Q&A posts, taxi ride and fare events,
connected-car telemetry, trades and shape sequences into reports and event
jobs. Everything is a function from DataFrames to DataFrames (or from a
session and a folder of tables to a DataFrame), planned by Catalyst.

Sub-packages:

* ``sources``   -- fixed schemas, table loading, CSV/XML/text/message ingest
* ``functions`` -- Column expressions (geo grid, distances, event time) and
                   the SQL functions registered for user queries
* ``operators`` -- domain-free operators: de-duplication, size-checked
                   broadcast, bucketed ordered scans, as-of joins, runs
* ``plans``     -- the named jobs for each data set
* ``streaming`` -- Structured Streaming forms and run helpers
"""

__version__ = "0.1.0"
