"""roamlens: customer analytics and segmentation for travel-booking data on Apache Spark.

From four tables (users, sessions, flights, hotels) the library selects an active cohort, reduces
every customer's sessions, flights and hotel stays to one feature row, standardises the features,
clusters customers with k-means, attaches a loyalty perk to each segment and reports on the
segments. Everything is expressed with the DataFrame API and MLlib, so Catalyst plans the work and
the results stay distributed.

Subpackages:

* ``sources``   - table schemas, readers (parquet, JDBC), catalog checks and sinks.
* ``functions`` - Column expressions (guarded ratios, net prices, distances, ages).
* ``operators`` - DataFrame-to-DataFrame building blocks (cohort, joins, per-user metrics,
  profiling, scaling, clustering, correlation, segment reports).
* ``plans``     - the composed jobs: user features, the session extract, segmentation, ingest,
  and :mod:`roamlens.plans.jobs`, one ``(spark, source_dir)`` entry point per job.
* ``streaming`` - Structured Streaming jobs that keep session and per-user tables current.
"""

__version__ = "0.1.0"
