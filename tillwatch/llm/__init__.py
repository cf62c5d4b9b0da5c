"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Unlike the rest, most of it runs numpy inside
its tasks, so executors need Python with the packages of the ``llm`` extra.
"""
