"""Preparing text for language-model training: filters, de-duplication, extraction and encoding.

Every operator takes DataFrames with the columns its docstring names, ignores all others and
returns whole results. ``queries`` applies the operators to the tables of a folder.
"""
