"""Predefined jobs and queries over a folder of landed tables.

Each takes a session, the folder and optionally ``Settings``, and returns a ``DataFrame``. Jobs
that write data create a new lake under ``spark.checkpoint.dir``; to maintain your own lake,
pass it to ``skyledger.plans`` or ``skyledger.streaming``.

The ``sql`` folder contains brute-force reference implementations in DuckDB SQL, which the
tests compare the query results against.
"""
