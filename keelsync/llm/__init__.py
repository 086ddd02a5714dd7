"""Prepare text corpora for language model training. The rest of the library does not import this.

Document operators read the `doc_id` and `text` columns. Null text is treated as empty, and invalid
UTF-8 bytes as U+FFFD. Operators that add columns overwrite input columns of the same name and
preserve all others.
"""
