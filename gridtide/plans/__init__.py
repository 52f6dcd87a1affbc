"""Jobs and reports, organized by business area.

Each area provides DataFrame transformations and entry points that take ``(spark, input_dir)``
and apply them to the landed tables. Entry points that write tables also take an ``output_dir``.
Each area's ``sql`` module defines its expected results as DuckDB reference queries for the tests.
"""
