"""Operators that prepare text and vectors for training language models.

Each module holds one operator; ``jobs`` applies them to the tables of a data
folder. ``arrays``, ``components``, ``pair_blocks``, ``bit_table`` and
``pretokens`` hold what several operators share.
"""
