"""Predefined queries over a folder of the standard tables (see `ganttry.sources.tables`).

Each query takes `(spark, folder)` and returns a DataFrame. Queries that run a job write its output
to a new scratch path in the shared checkpoint folder; call the job directly to set the output path.
"""
