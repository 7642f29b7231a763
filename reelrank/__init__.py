"""reelrank: ratings analytics and recommendation as Spark DataFrame jobs.

The library turns a raw ratings log and a movie catalogue into clean tables,
activity profiles, leak-free time splits, ALS models, evaluation metrics and
per-user recommendation and history views, all as lazy DataFrame plans that
Catalyst optimises and Spark runs on any cluster size.

Layout:

* ``sources``   -- declared table schemas, readers, writers and run folders.
* ``functions`` -- column expressions (id checks, request parsing, text).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks.
* ``plans``     -- named jobs over a folder of tables, ready to run.
* ``streaming`` -- Structured Streaming versions of ingest and upkeep jobs.
"""

__version__ = "0.1.0"
