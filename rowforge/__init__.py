"""rowforge: Spark-native data preparation, feature building, model fitting and
segmentation over raw business tables.

Layout:

* ``sources``   -- table readers with declared schemas, CSV readers, result writers.
* ``functions`` -- ``Column -> Column`` parsers and scalar helpers (all JVM-side).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks (cleaning, profiling,
  sampling, features, models, evaluation, linkage).
* ``plans``     -- end-to-end jobs, one function per job taking ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming and incremental versions of the retail and
  scoring jobs.
"""

__version__ = "0.1.0"
