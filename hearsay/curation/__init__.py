"""Lexicon curation: auditing entries, applying edits and discovering candidate words."""
