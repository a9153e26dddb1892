"""Preparing text for language models: quality and toxicity scoring, duplicate
removal, benchmark decontamination, chat formatting, source mixing, language-model
scoring, vector search and URL rules.

Nothing else in the library depends on this subpackage.
"""
