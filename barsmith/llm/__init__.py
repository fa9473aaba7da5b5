"""Text preparation for language-model training: cleaning, deduplication, tokenisation and storage.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless noted otherwise:

- null text is treated as empty, and text is never truncated;
- empty input produces an empty result with the usual schema;
- other columns are never read, regardless of name, and filters pass them through unchanged.

Operators that compare or join documents require unique ids; see ``corpus.deduplicate_by_id``.
Nothing else in the library imports this package.
"""
