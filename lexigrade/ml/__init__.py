"""Topic features and classifiers as ``pyspark.ml`` stages, for pipelines that are fitted once and saved.

A fitted stage holds DataFrames rather than arrays and saves them as Parquet alongside the standard Spark metadata,
so ``PipelineModel.load`` can restore it in any session.
"""

__all__ = []
