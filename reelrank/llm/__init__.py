"""Text corpus preparation for language-model training: filtering, deduplication, packing and archiving.

Nothing else in the library imports this package. All operators handle edge cases the same way:

* Null text is treated as empty, and long texts are never truncated.
* Operators that return results per id drop rows with a null id and deduplicate rows by id.
  ``corpus.normalize_documents`` defines which row is kept.
* Only the columns that the caller specifies are read, so other columns may have any name.
* Empty input produces an empty result with the usual schema.
"""
