"""Text corpus preparation for language model training: filtering, deduplication and tokenization.

Operators take and return DataFrames. ``queries`` applies them to a directory of stored tables. The
rest of the library does not depend on this package.
"""
