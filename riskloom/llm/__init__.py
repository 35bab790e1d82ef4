"""Text corpus preparation for language models: filtering, deduplication, encoding and packing.

Operators accept any DataFrame with an id column and a text column. Reporting operators return
``doc_id`` plus their result columns and ignore all others. Operators that filter or rewrite
documents preserve the input columns, regardless of their names.
"""

from riskloom.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
