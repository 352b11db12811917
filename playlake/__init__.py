"""playlake: music-listening analytics on Spark.

The package turns raw top-track API responses, staged landing files, a play
log and audio-feature lookups into raw, staging and model tables, using the
DataFrame API so that every job partitions across a cluster.

Layout:

* ``functions``  - Column expressions (JSON documents, batch stamps, numbers).
* ``sources``    - readers for tables, the landing stage, CSV and remote APIs.
* ``operators``  - reusable DataFrame -> DataFrame building blocks.
* ``plans``      - the named jobs and reports, each a function of DataFrames.
* ``streaming``  - Structured Streaming loaders and running aggregates.
"""

__version__ = "0.1.0"
