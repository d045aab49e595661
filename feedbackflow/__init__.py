"""feedbackflow: Spark jobs that turn landed product-review and forum data into clean tables.

Every operator is a ``DataFrame -> DataFrame`` (or ``Column -> Column``) function built from
Spark built-ins, so Catalyst plans, prunes and pushes down the whole job. The package layout:

* ``functions``  column expressions (text cleanup, category paths, timestamps, JSON fields)
* ``sources``    declared schemas, table loading, JSON page decoding, CSV/Parquet sinks
* ``operators``  relational building blocks: cleaning, paging, catalog, forum, cards, profiles
* ``plans``      end-to-end jobs that read a folder of tables and return result DataFrames
* ``streaming``  Structured Streaming versions of the cleaning and counting jobs
"""

__version__ = "0.1.0"
