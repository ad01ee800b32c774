"""Text corpus preparation for language models: filtering, deduplication, mixing and tokenization.

Nothing else in the library depends on this package. Each operator reads only the columns listed in
its docstring, so extra columns may have any name.
"""
