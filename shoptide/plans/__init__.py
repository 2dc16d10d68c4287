"""E-commerce analyses and jobs, with one package per business domain.

Each package has the same modules:

* ``analysis``: DataFrame transformations that implement the business rules;
* ``jobs``: restartable jobs that take input, output and checkpoint locations;
* ``queries``: ``(spark, folder)`` functions that run the analyses and jobs on a directory of stored feeds;
* ``plain_sql``: DuckDB SQL reference implementations that the tests compare results against.
"""
