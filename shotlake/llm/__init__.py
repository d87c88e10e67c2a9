"""Operators that turn a text corpus into training data. Nothing else in the library depends on them."""

from shotlake.session import register_pickle_by_value

register_pickle_by_value(__name__)
