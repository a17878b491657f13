"""velostar: bike-share and weather feed analytics on Apache Spark.

The package turns landed bike-share and weather API payloads into a star
schema (network, station and time dimensions; station status and weather
facts) and answers availability, data-quality and feed-health questions
over it.  Every transform is a ``DataFrame -> DataFrame`` function so the
same logic serves batch loads and Structured Streaming micro-batches.

Layout:

* ``functions`` - column expressions (JSON bodies, flags, times, geo, URLs)
* ``sources``   - readers and writers at the edges (landed tables, CSV
  hand-offs, JDBC, HTTP fan-out, message hub)
* ``operators`` - the transforms: networks, stations, weather, star tables,
  quality checks, analytics, time series and feed health
* ``plans``     - end-to-end loads that write the star tables
* ``streaming`` - the continuous versions of the loads and alert streams
"""

__all__ = ["schemas", "session", "warehouse"]
