"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a general function over a DataFrame of texts,
and a job ``run_*`` that applies it to a whole table with its usual settings.
Nothing else in the library imports this package.
"""
