"""scanlens: Spark-native analytics for internet scans of hosts with many open ports.

Modules:

* ``sources``   -- readers and writers with declared schemas (scan tables, raw JSON
  scan lines, trial logs, code dictionaries, the partitioned observation store).
* ``functions`` -- Column-level building blocks (port arrays, entropy, cloud test,
  IPv4 numbers, trial-log keys and scores).
* ``operators`` -- DataFrame -> DataFrame operators (host profiles, snapshot
  summaries, port analytics, bucket co-occurrence, encoding, splits, evaluation,
  trial-log analytics, model training).
* ``plans``     -- complete jobs over a folder of tables, one per published query.
* ``streaming`` -- Structured Streaming versions of ingest, profiling and the
  sweep heartbeat.
"""

__version__ = "0.1.0"
