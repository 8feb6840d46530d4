"""Operators that prepare text for training language models: filter, deduplicate, score, count and mix.

Each operator reads only the columns listed in its docstring, so extra columns may have any name. Texts are never
truncated, and empty input produces an empty result with the usual schema.
Nothing else in the library depends on this package.
"""
