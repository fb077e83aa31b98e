"""Retail and customer analytics on Apache Spark.

The package is layered, and each layer imports only from those listed above it:

* ``functions``: column expressions.
* ``sources``: reading tables, directories and databases; publishing results.
* ``operators``: generic DataFrame transformations and model fitting.
* ``plans``: reports and batch jobs for each business domain.
* ``streaming``: jobs that update the same results incrementally as rows arrive.
"""

__version__ = "0.1.0"
