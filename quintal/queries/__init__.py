"""Predefined queries and jobs over a data directory.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. Those that write also
take an ``output_dir``, which defaults to scratch storage scoped to the application.
The ``sql`` directory contains plain SQL reference implementations for verifying the queries.
"""
