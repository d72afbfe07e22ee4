"""Operators for preparing language-model training data: tokenizing, packing, filtering,
near-duplicate grouping, text extraction and vector search over DataFrames."""
