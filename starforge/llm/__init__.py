"""Operators that prepare text corpora for training language models.

Every operator takes and returns Spark DataFrames. Text is read in Arrow
batches and worked on as byte arrays, a few megabytes at a time; everything
that has to meet across documents goes through Spark's shuffles.
"""
