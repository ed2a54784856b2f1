"""Row-by-row reference implementations of every job in plain Python.

Nothing here uses Spark or the library under test. Each function is named after its job, takes
the tables as lists of dicts, and returns the expected rows.
"""
