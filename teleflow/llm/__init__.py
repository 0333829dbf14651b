"""Preparation of text corpora for language-model training.

Operators take DataFrames with named key and text columns; ``queries`` applies
them to whole tables of a folder.
"""
