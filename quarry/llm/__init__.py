"""Operators that prepare text corpora for training language models.

Text-level work runs as Arrow batches inside Spark tasks: numpy looks at the UTF-8 bytes of many
texts at once, and Spark partitions, shuffles, groups and joins. Every operator takes and
returns DataFrames.
"""
