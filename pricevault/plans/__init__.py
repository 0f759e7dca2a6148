"""The batch jobs, one package per subject.

In each package, ``queries`` holds the ready-made jobs that take a session and a folder of input
tables, and ``expected_sql`` states their results a second time in DuckDB SQL for the tests. The
other modules hold the transformations and the entry points that take DataFrames and folders.
"""
