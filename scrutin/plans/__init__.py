"""Named end-to-end jobs. Each takes ``(spark, data_dir)`` - a folder holding
the input tables as ``<name>.parquet`` - plus optional parameters, and
returns a DataFrame. Streaming jobs run to the end of the available input
(``availableNow``) in a fresh folder under ``spark.checkpoint.dir`` and
return what they wrote, read back."""
