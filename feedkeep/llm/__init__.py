"""Operators that turn a web-text corpus into training data.

Every operator takes and returns DataFrames and works on whole tables and
whole texts. Text statistics, hashing and tokenization run as numpy code over
Arrow batches inside Spark tasks; everything that brings rows together is a
Spark join, grouping or shuffle.
"""
