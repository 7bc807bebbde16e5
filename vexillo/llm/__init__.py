"""Preparing text corpora for language-model training: filtering, deduplication, mixing and packing.

Nothing else in the library imports this subpackage. Its operators take and
return DataFrames; ``vexillo.llm.jobs`` binds them to a folder of tables.
"""
