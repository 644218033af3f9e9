"""Jobs that prepare web text for training language models.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies them to the
``documents``, ``pages`` and ``embeddings`` tables. Nothing outside this subpackage imports it.
"""
