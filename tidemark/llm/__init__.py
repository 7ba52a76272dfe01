"""Operators for preparing language-model training text at corpus scale.

Each module is one operator over a table of documents: language-model
scoring, language identification, repeated-substring and near-duplicate
removal, benchmark decontamination, boilerplate lines, quality filters and
sequence packing.
"""
