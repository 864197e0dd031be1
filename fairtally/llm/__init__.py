"""Preparing text corpora for language-model training.

Each module holds one operation on a table of documents: quality rules and a
quality classifier, near-duplicate groups, benchmark decontamination, toxicity
and licence scans, language-model scores, exact subword encoding, token counts
and token files. ``jobs`` applies them to stored tables.

Every operation takes a DataFrame with an id and a text column, reads no other
column, and gives a defined result for null or empty texts.
"""
