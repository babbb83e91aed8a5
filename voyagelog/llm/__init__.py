"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operation on a table of documents: fingerprints, fuzzy
line and document de-duplication, packing into token sequences, token files,
mixing sources, placement on shards, licence texts, language and quality.
"""
