"""Preparation of language-model training data: one module for each operator.

Every operator takes and returns DataFrames. ``queries`` holds the jobs of
``(spark, source_dir)`` that apply them to whole tables.
"""
