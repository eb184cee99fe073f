"""Preparing text for language-model training: counting, labelling, filtering, deduplicating and packing.

Each module holds one operator over DataFrames; `jobs` has the runnable
`(spark, source_dir)` entry points.
"""
