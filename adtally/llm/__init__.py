"""Operators that turn a text corpus into training data: filtering, deduplication, tokenization, packing and search.

Nothing else in the library depends on this package.
"""

from adtally.session import register_pickle_by_value

register_pickle_by_value(__name__)
