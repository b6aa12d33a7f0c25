"""Operators that prepare text corpora and vectors for model training.

Each module holds one operator with its general interface, and a thin query
that applies it to the tables of a data folder.  Operators written in Python
work on Arrow batches inside Spark tasks; Spark partitions, shuffles, joins and
aggregates the rows between them.
"""
