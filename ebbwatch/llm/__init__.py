"""Operators that turn a raw text corpus into training data for language models.

===========================  ==================================================================
:mod:`.url_filter`           Allow or block pages by site rules and wildcard patterns
:mod:`.toxicity`             Train a calibrated toxicity classifier on labelled documents
:mod:`.near_duplicates`      Group near-duplicate documents by word shingle overlap
:mod:`.vector_duplicates`    Group near-duplicate embeddings by cosine similarity
:mod:`.neighbours`           Find the nearest neighbours of query embeddings
:mod:`.personal_data`        Detect and redact PII using only built-in functions
:mod:`.mixing`               Sample from sources according to mixture weights
:mod:`.sharding`             Split a table into shards balanced by size in bytes
:mod:`.byte_pairs`           Encode and decode text with a byte-level BPE vocabulary
:mod:`.token_files`          Write and read token ids in a compact format
===========================  ==================================================================

:mod:`.queries` applies each operator to a folder of tables. Nothing else in the library depends on
this package.
"""
