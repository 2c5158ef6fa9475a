"""Preprocessing, estimators and model bundles as ``pyspark.ml`` stages.

Each stage works standalone or alongside Spark's built-in stages in a ``Pipeline`` or ``CrossValidator``, and is saved
and loaded with it. Stages exchange data as ML vectors. They only append columns and raise an error if an output column
already exists. Fitted stages do not require a Python worker.
"""
