"""Built-in queries over a data folder; see ``DataFolder`` for the tables it contains.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries write only to the
application's scratch directory; the functions in ``visitodds.jobs`` accept persistent output paths.

Queries that can be expressed in SQL have a ``.sql`` file of the same name next to their code. These are
DuckDB reference implementations, independent of the Spark code, that the tests compare results against.
"""
