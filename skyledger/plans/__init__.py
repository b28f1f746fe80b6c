"""Batch jobs and reports, grouped by subject.

Each provides a DataFrame transformation for use in other jobs, and a ``(spark, data_dir)`` entry
point that runs it on a directory of input tables. A ``.sql`` file of the same name holds the
reference query in plain SQL; the tests check that both give the same result.
"""
