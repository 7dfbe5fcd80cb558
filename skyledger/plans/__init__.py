"""Predefined plans over a data directory. Each is a function of (spark, data_dir) that returns a DataFrame.

The data directory is never modified. Plans that write operate on copies of the stored tables in a new directory
under `spark.checkpoint.dir`, then read back and return their output. Most plans have an accompanying .sql file
with a reference query that the tests compare their results against.
"""
