"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames. Text is read whole, whatever its
length, and nothing but tables of a fixed size is sent to the executors.
"""
