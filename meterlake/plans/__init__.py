"""Composed jobs: the pipeline from raw files to stored tables, reports and checks."""
