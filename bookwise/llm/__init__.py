"""Text-corpus operators: cleaning, deduplicating, mixing and packing training data.

Each module holds one operator that takes and returns DataFrames;
``queries`` applies them to the corpus tables of a source folder.
"""
