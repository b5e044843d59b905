"""tessera: Spark DataFrame operators and pipelines that turn raw listening logs,
flight files, post archives and shop pages into clean, checked, query-ready tables.

Sub-packages:

* ``functions`` – Column expressions (text, time, numeric) used everywhere.
* ``operators`` – DataFrame-to-DataFrame building blocks (filters, joins, keys,
  aggregates, ordering, profiling, quality checks, HTML extraction).
* ``sources``   – readers for the raw inputs and writers for the modelled tables.
* ``plans``     – the pipelines composed from them (music, flights, posts, products).
* ``streaming`` – incremental and streaming loads.
"""

__version__ = "0.1.0"
