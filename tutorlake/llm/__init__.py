"""Operators that prepare text corpora for language-model training.

Each module holds one operator, a general function from DataFrames to a
DataFrame, and the job that applies it to the tables of a data folder.
"""
