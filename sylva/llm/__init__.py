"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame and column names and returns a DataFrame.
A missing text counts as an empty one.  Work on whole texts runs in Arrow
batches inside Spark tasks; everything that relates documents to each other
(duplicates, links, corpus counts) runs as Spark shuffles and joins.
"""
