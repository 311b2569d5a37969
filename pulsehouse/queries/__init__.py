"""Named queries over a study data directory, each a function of (spark, data_dir).

The directory contains the inputs defined in `pulsehouse.sources.inputs`. Queries that persist tables write
them to a new directory under `spark.checkpoint.dir` and return the data read back from it.
"""
