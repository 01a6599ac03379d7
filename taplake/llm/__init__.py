"""LLM training data preparation: filtering, deduplication, search, archiving and packing.

This subpackage is optional, and nothing else in the library imports it. Each module implements one operator or
operator component; ``taplake.llm.jobs`` applies them to a directory of tables.
"""
