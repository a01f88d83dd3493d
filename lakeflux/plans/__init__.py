"""Ready-made jobs for an order feed, an object inventory and a trip table.

Each is a function of a session and a folder of input tables (see `datasets`) that returns a DataFrame.
Whatever it stores goes into a new `Workspace`, so runs never meet. Beside each module, a `_sql` module
states the same results in DuckDB's SQL, as an independent check.
"""
