"""Spark jobs that turn irregular spreadsheet deliveries into clean, versioned tables.

Workbooks arrive decoded as grids (one row per sheet row, cells by position).
The jobs detect headers and rule blocks, unpivot them, standardize names and
codes, score compliance questionnaires, repair station identities against a
master list, and keep type-2 station history, in batch or as a stream.
"""

__version__ = "0.1.0"
