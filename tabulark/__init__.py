"""Spark jobs that turn raw tables into statistics, features and evaluated models."""

__version__ = "0.1.0"
