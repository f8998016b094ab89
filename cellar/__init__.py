"""cellar: audit and export jobs for sparse, versioned wide-column tables on Spark.

A table is a DataFrame of cells ``(row_key, family, qualifier, ts, value)``.
The operators are plain functions from DataFrame to DataFrame built from
Spark's own column functions, so Catalyst plans them, pushes their filters
into the scan, and runs them on any source Spark can read.
"""

__version__ = "0.1.0"
