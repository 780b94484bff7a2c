"""Named queries: functions that take a SparkSession and a data directory and return a DataFrame.

A plan reads the input tables in the directory and passes them to the operators and jobs. Plans that
modify tables work on a copy in the shared scratch directory and never change their input. The ``sql``
directory contains an independent DuckDB definition of each plan whose result is exact.
"""
