"""Operators that turn a crawl into training data for language models.

Each operator reads only the columns listed in its docstring, so extra columns never collide with its internal ones.
Nothing else in the library imports this package.
"""
