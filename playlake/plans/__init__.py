"""Named jobs and reports.

Each module holds DataFrame-level functions (inputs in, result out) and, for
every job, a table-level function ``name(spark, root)`` that reads the input
tables under ``root`` and returns the result.  Where a result can be stated
in plain SQL, a ``*_SQL`` constant beside the job says the same thing for a
SQL engine and serves as its test.
"""
