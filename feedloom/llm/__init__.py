"""Operations for building training corpora from a ``documents`` table.

Every operator takes a DataFrame with ``doc_id`` and ``text`` and returns one; ``jobs`` binds them
to a folder of tables. The rest of the library does not depend on this package.
"""
