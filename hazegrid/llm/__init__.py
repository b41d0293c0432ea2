"""Text corpus preparation for LLM training: filtering, deduplication, archiving and mixing.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise, they
return one row per input row (including duplicates), treat null text as empty, preserve null IDs, ignore extra columns
regardless of name, and return empty output for empty input. ``jobs`` applies them to stored tables.
"""
