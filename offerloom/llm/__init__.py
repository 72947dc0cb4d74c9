"""Preparation of text corpora for training language models: ingest, filter, deduplicate, decontaminate, mix, format.

Each module implements one DataFrame-to-DataFrame operator; `queries` applies them to a directory of tables. The rest
of the library does not depend on this package.
"""
