"""Jobs: each reads the landed tables below one folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with documented
defaults. SQL constants beside a job state the same result in DuckDB's dialect over
views named like the input tables; the tests compare the two.
"""
