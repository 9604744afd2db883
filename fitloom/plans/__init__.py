"""End-to-end jobs over the stored tables.

Each job is a function of ``(spark, root)`` that reads the tables it needs
from the folder ``root`` and returns its result as a DataFrame. Jobs are
built from ``fitloom.sources`` and ``fitloom.operators``; the general
workflows they call take DataFrames and column names, so they run on any
table of the same shape.
"""
