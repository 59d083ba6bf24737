"""nordpulse: Spark jobs for weather and electricity-market time series.

The package turns spot-price feeds, station observations, gridded weather
forecasts, landed broker messages and consumer commits into deduplicated
archives, per-station and per-zone tables, forecast run audits, backlog
figures and a linear price model.  Every job is a ``DataFrame -> DataFrame``
plan built from Spark SQL expressions, so the same code runs in batch and in
Structured Streaming micro-batches.

Layout:

* ``functions`` -- column expressions (time parsing, distances, unit
  conversions, decimal-comma text).
* ``operators`` -- generic building blocks (first-per-key dedup, exact
  nearest-neighbour join, guarded broadcast, merge-on-read upserts).
* ``plans`` -- the domain jobs, one module per subject.
* ``sources`` / ``sinks`` -- table readers, HTTP and file transports,
  archive and topic writers.
* ``streaming`` -- checkpointed streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
