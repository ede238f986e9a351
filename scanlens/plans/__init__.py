"""Complete jobs: each takes a session and the folder holding the tables.

Several jobs carry reference SQL (a ``*_SQL`` constant beside the job) that
states the same result in plain SQL over the tables registered as views under
their own names; the tests run it on an independent engine and compare.
"""
