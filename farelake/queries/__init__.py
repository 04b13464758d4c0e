"""Ready-made queries: each is a function of a session and a folder of input tables.

Reports are computed straight from the inputs. Jobs that write run in a new lakehouse under the shared
folder, and return what they stored. `sql/` states the expected results independently, for DuckDB.
"""
