"""Preprocessing stages, outlier filters, learners and hyperparameter tuning for ``pyspark.ml`` pipelines."""
