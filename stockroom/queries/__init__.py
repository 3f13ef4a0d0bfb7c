"""Predefined reports and jobs over a folder of Parquet tables or a warehouse.

Every query is a function of ``(spark, tables)`` that returns a DataFrame. Queries never modify ``tables``:
those that write data use their own scratch warehouse. Where the result can be expressed in SQL, a
``*_SQL`` constant next to the function holds the equivalent DuckDB query, and the tests compare the two.
"""
