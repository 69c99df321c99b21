"""aerolens: airline booking analytics on Apache Spark.

The library turns two raw inputs -- an airport master file (CSV lines) and a
feed of booking events (JSON lines) -- into curated Parquet tables, reduces the
event log to the current state of each booking, and answers questions such as
"which destination country received the most distinct passengers per season and
weekday".  Every step is a DataFrame-to-DataFrame function built on Spark's own
functions, so Catalyst plans the work and it runs unchanged from a laptop to a
cluster.

Packages:

* ``aerolens.sources``    -- reading the raw lines and the curated tables, writing outputs.
* ``aerolens.functions``  -- Column-level helpers (instants, local dates, seasons, zones).
* ``aerolens.operators``  -- reusable relational steps (flatten, latest-per-key, top-k, ...).
* ``aerolens.plans``      -- the jobs: ingests, reports, audits, networks, models.
* ``aerolens.streaming``  -- the same jobs fed continuously by Structured Streaming.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
