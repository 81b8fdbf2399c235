"""Operators that prepare text, urls and vectors for training language models.

Each module holds one operator with its own general interface; ``queries``
applies them to whole tables with production parameters. Nothing else in the
library imports this package.
"""
