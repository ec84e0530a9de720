"""faultlens: fault impact ranking and cost-sensitive fault diagnosis for fan-coil units on Spark.

Sub-packages:

* ``sources``   - table readers with explicit schemas, result writers.
* ``functions`` - column expressions (unit conversion, time parsing, scenario rules, information measures).
* ``operators`` - DataFrame -> DataFrame steps (preparation, labels, KPIs, impact, binning, TAN, metrics).
* ``plans``     - whole jobs over a data folder, one function per job taking ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of ingest, daily energy, resampling and control state.
"""

__version__ = "0.1.0"
