"""Operators that prepare text for training language models.

Each module holds one operator, DataFrame in and DataFrame out; ``queries``
applies them to the tables of a warehouse folder.
"""
