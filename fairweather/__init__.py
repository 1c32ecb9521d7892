"""Fairweather: a data warehouse of city weather and attractions, built on Spark.

``functions`` contains column expressions, ``operators`` and ``models`` contain DataFrame transformations,
``sources`` handles storage I/O, ``plans`` and ``streaming`` contain the jobs that maintain a warehouse,
and ``queries`` runs all of these on a directory of input tables. ``cli`` exposes the jobs and queries as commands.
"""

__version__ = "0.1.0"
