"""Text-corpus jobs: licence and secret scans, quality rules, language-model
scores, tokenisation, de-duplication and mixing.

Each module holds one operator that takes and returns DataFrames, and the job
that applies it to the tables of a folder. Words are runs of bytes other than
space and the ASCII controls tab to carriage return; only A-Z are lower-cased.
"""
