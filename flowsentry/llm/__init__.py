"""Preparation of text corpora for language-model training.

Chat formatting, source mixing, quality rules and classifiers, language-model
scoring, near-duplicate detection, HTML extraction, benchmark decontamination,
secret scanning and toxicity scoring, each a function of DataFrames.
"""
