"""Jobs, grouped by domain.

In each subpackage the job modules take DataFrames and parameters. The ``queries`` module binds them
to the tables in a data directory with default parameters, and ``sql`` provides independent
reference queries that define the expected results for the tests.
"""
