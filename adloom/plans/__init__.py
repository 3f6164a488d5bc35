"""Batch jobs. Each takes a SparkSession and the input table directory, and returns its result.

Jobs that write output take ``out_dir``. Reusing a directory resumes or reruns the job; omitting it
creates a new directory for the run. The ``*_sql`` modules define the expected results in DuckDB SQL.
"""
