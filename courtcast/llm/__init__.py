"""Text corpus preparation for language-model training: filtering, scoring, search, deduplication, mixing and packing.

The rest of the library does not depend on this package. Its operators share these conventions:

- Words are delimited by ASCII whitespace. Null text is treated as an empty string.
- Every input row is a separate document, even if its doc_id is null or the row is an exact duplicate.
- Text is never truncated. A very long text needs memory proportional to its length in the task that processes it.
- Empty input produces an empty result with the usual schema.
- Operators that report on documents ignore extra columns. Operators that return documents pass them through regardless
  of name, except that a column added by the operator replaces an input column of the same name.
"""
