"""Claims reserving on Spark: triangles, chain ladder, loss ratios and data checks.

Every operator is a function from DataFrames to a DataFrame built from Spark's
built-in expressions; :mod:`actuarium.jobs` holds ready-to-run jobs over a folder
of raw tables.
"""

__version__ = "0.1.0"
