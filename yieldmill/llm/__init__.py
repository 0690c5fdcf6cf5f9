"""Operators that turn a text corpus into training data. Nothing else in the library depends on this package.

A *documents* DataFrame has an integer `doc_id` column and a `text` column. Each operator documents how it handles
nulls, empty strings, ties and duplicate rows. Extra columns are allowed under any name: they are ignored, or passed
through if the operator returns its input rows. An output column overwrites any existing column with the same name.
Empty input produces an empty result.
"""

from yieldmill.session import register_pickle_by_value

register_pickle_by_value(__name__)
