"""Ready-to-run jobs over a folder of the four Parquet tables.

Each job is a function `(spark, base_dir) -> DataFrame`: it reads the tables it
needs from `base_dir`, builds the plan from the operators, writes what the
job must persist to a fresh folder under the session's shared work folder,
and returns the result as a lazy DataFrame.
"""
