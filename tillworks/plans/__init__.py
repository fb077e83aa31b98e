"""Reports and batch jobs, organized by business domain.

In addition to its DataFrame transformations, each domain has up to three modules:

* ``jobs``: parameterised entry points that read their input and publish a release of tables.
* ``queries``: predefined reports ``(spark, data_dir) -> DataFrame`` over a directory of Parquet tables.
* ``sql``: the same reports in DuckDB SQL, used as reference implementations in the tests.
"""
