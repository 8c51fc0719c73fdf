"""Operators that turn a text corpus into training data for language models.

``quality``          score texts with an additive model trained on labelled data
``line_dedup``       deduplicate repeated line sequences, keeping the first occurrence
``substring_dedup``  remove every long byte string that occurs more than once
``jaccard_join``     cluster near-duplicate documents by word shingle similarity
``decontamination``  detect and remove benchmark n-grams
``secret_scan``      detect credentials and high-entropy tokens
``license_scan``     detect licence notices
``neighbours``       search embeddings for nearest neighbours
``sharding``         partition documents into equally sized shards
``packing``          tokenise documents and pack them into training sequences
``queries``          run each of the above on a directory of tables

A *documents* DataFrame has ``doc_id`` (long) and ``text`` columns; either may contain nulls or
duplicates. Unless documented otherwise, an operator preserves all input rows and columns and adds
its own columns, overwriting any with the same name. Nothing else in the library depends on this
package.
"""
