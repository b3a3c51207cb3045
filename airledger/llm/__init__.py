"""Prepare text corpora for training language models: filtering, deduplication, formatting and packing.

The operators are DataFrame transformations, and `queries` applies them to a folder of tables. Nothing else in
airledger depends on this package.
"""
