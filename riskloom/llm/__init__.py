"""Operators that prepare large text collections for language-model training.

Each module holds one operator that works on any DataFrame with the columns it
names; :mod:`riskloom.llm.queries` applies them to a folder of tables.
"""
