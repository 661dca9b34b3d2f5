"""Corpus preparation for language model training: filtering, deduplication, scoring and mixing.

Each top-level module implements one DataFrame operator. ``common`` contains shared Spark
transformations, and ``kernels`` contains the array routines that run inside tasks.

All operators read texts in full, so task memory scales with the longest text. Empty input produces an
empty result with the usual schema. Extra columns never affect result values, except as tie-breakers for
duplicate ids during mixing. An input column with the same name as a result column is overwritten.
"""
