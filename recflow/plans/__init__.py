"""Whole jobs over a data folder: each is a function of ``(spark, data_dir)``.

A data folder holds the service's tables as Parquet, one ``<name>.parquet``
each: ``movies``, ``ratings``, ``title_basics``, ``title_ratings`` (the raw
file text), ``messages`` (broker envelopes), ``user_factors`` and
``item_factors`` (a saved factor model) and ``requests`` (the dashboard's
request log). Jobs that write (event tables, models, answers) write under a
fresh folder of the session's checkpoint folder.
"""
