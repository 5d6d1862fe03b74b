"""Preparation of text corpora for language-model training.

Each module holds one operator as a ``DataFrame -> DataFrame`` function;
``queries`` applies them to whole tables.  Nothing outside this package
imports it.
"""
