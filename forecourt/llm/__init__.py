"""Text corpus preprocessing for language-model training.

Unless documented otherwise, each operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column, and
returns every row with result columns added. Other columns pass through, except that a result column overwrites an
input column of the same name. Empty input produces an empty result. Several operators scan their input more than once,
so pass a materialized table rather than an expensive query. Character-level operators decode invalid UTF-8 bytes
as U+FFFD.
"""
