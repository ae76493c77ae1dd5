"""Operators for preparing text corpora for language-model training, at corpus scale on Spark."""
