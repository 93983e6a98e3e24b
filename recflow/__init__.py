"""recflow: a movie recommender's data work as Spark DataFrame jobs.

Subpackages:

- ``sources``: readers for the catalog, rating and title files, the message
  envelope, event-table loading and status, and working folders.
- ``functions``: column expressions shared by every job (clean ids, event-time
  parsing, rounding, labels, vector arithmetic).
- ``operators``: DataFrame-in, DataFrame-out building blocks (event routing,
  catalog audits, the interaction matrix, the train/test split, the factor
  model, exact blocked top-k scoring, similarity).
- ``streaming``: Structured Streaming routes from a message stream into
  append-only event tables, with one checkpoint per topic.
- ``plans``: whole jobs over a data folder, each a function of
  ``(spark, data_dir)`` returning a DataFrame.
"""

__version__ = "0.1.0"
