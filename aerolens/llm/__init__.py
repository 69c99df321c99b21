"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a DataFrame of documents or vectors and a
``run_*`` job that applies it to the tables in a folder.  Code that runs on
executors works on Arrow batches; Spark does the partitioning, the shuffles and
the sorting.
"""
