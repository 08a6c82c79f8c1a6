"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text``. Operators that add columns to their input overwrite existing columns
of the same name; all others read only the columns that they need. The rest of the library does not depend on this
package.
"""
