"""Jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding ``<table>.parquet``
inputs and returns a DataFrame.  Jobs are thin: they read the inputs and
compose operators from :mod:`ludometrics.operators` and plans from
:mod:`ludometrics.plans`.
"""
