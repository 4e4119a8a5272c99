"""tessera: Spark-native analytics for wide sparse part tables and monthly customer panels.

The package is a set of DataFrame-to-DataFrame functions:

* ``sources``   -- readers and writers: typed panels, raw extract lines, sparse samples, exports.
* ``functions`` -- column expressions for cleaning text, dates and arrays.
* ``operators`` -- table operators: reshaping, profiling, panel roll-ups, imputation,
  correspondence analysis, multivariate statistics, recommendation scoring and models.
* ``plans``     -- complete jobs that read named tables from a folder and return a result.
* ``streaming`` -- the incremental, restartable version of the extract ingest.
"""

__version__ = "0.1.0"
