"""Text corpus preparation for language-model training: extract, filter, deduplicate, mask PII, score, tokenize.

Every operator takes a DataFrame and the names of its input columns. It reads only those, so any other
columns may have arbitrary names. Null text is treated as empty, and empty input yields an empty result.
"""
