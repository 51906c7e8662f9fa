"""Predefined queries: ``query(spark, folder)`` runs one job or report on an input folder.

The inputs are described in ``driftdock.sources.inputs``. Queries that write data use a new
sandbox dataset in the shared folder and return results read back from it.
"""
