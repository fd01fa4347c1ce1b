"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this subpackage.

All document operators share these input rules, enforced by `corpus.prepare_texts`:

* Only the id and text columns are read, so other columns may have any name. The output id column is `doc_id`.
* Null text is treated as an empty string. Text is never truncated.
* Rows with a null id are dropped. Rows are deduplicated by id, keeping the text that sorts last.
* Empty input produces an empty result with the usual schema.
"""
