"""Preparing text corpora for language-model training, as Spark jobs.

One module per operator; :mod:`slopewatch.llm.queries` applies each of them to
the tables of one folder.
"""
