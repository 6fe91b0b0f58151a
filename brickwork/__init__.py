"""Spark-native property valuation analytics.

The package cleans registered house sales and energy certificates, links them by
address and nearest date, enriches them with regional and macroeconomic series,
profiles the result, measures housing pressure, and trains, compares, explains and
applies price models with DataFrames and MLlib.

Layout:

- ``functions``: column expressions (parsing, normalisation, labels, repeatable hashing).
- ``sources``: readers for the raw tables, release-file parsers and sinks.
- ``operators``: DataFrame -> DataFrame steps (cleaning, joins, statistics).
- ``models``: feature encoding, regressors, evaluation and tree attributions.
- ``plans``: the named jobs, each a function of ``(spark, tables_dir)``.
- ``streaming``: incremental ingestion with Structured Streaming.
"""

__version__ = "0.1.0"
