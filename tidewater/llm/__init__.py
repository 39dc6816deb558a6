"""Operators for preparing language-model training data: counting, fingerprinting and joining
documents, tokenising and packing them, nearest neighbours, quality, licences and secrets.

Each module holds one operator with its own general interface; :mod:`tidewater.llm.queries`
applies them to whole tables.
"""
