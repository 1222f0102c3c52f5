"""scrutin: election-night vote processing on Spark.

Raw vote messages are validated against ordered quality rules, counted
continuously, loaded into query-oriented serving tables, and reported on.
Every stage is a DataFrame transformation, so the same operator runs over a
batch table or a Structured Streaming source.

Sub-packages:

* ``functions`` - Column expressions (JSON typing, time parsing, labels).
* ``sources``   - Readers for raw records, dimensions and serving tables.
* ``sinks``     - Writers: keyed serving tables, changelog topics, file exports.
* ``operators`` - DataFrame -> DataFrame building blocks (validation, counts,
  changelog normalisation, report panels).
* ``streaming`` - Long-running jobs built from the operators.
* ``plans``     - Named end-to-end jobs taking ``(spark, data_dir)``.
"""

__all__ = ["functions", "sources", "sinks", "operators", "streaming", "plans"]
