"""Dry runs of individual sync steps against the stored tables.

Use these to debug unexpected sync results by running one rule, join or write on the same input.
They call the same operators as the sync, but commit no changes to the warehouse.
"""
