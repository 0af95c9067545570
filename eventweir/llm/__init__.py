"""Text corpus preprocessing for language model training.

The operators take and return DataFrames. :mod:`eventweir.llm.jobs` applies each of them to a
directory of tables. Nothing else in the library depends on this package.
"""
