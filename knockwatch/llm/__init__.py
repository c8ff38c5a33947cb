"""Corpus preprocessing for LLM training: filtering, deduplication, tokenization and packing.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Unless documented otherwise,
operators treat null text as empty, allow null or duplicate ids, process rows independently and
return empty output for empty input. Added columns overwrite existing columns of the same name;
all other columns pass through. Texts are always processed whole, so a task needs memory for one
Arrow batch plus a small multiple of the longest text.
"""
