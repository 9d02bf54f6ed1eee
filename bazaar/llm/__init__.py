"""Preparation of text and vectors for training language models.

``words`` and ``tables`` hold what several jobs share. Each other module is one operator over whole
tables: ``chunk_dedup``, ``fingerprints``, ``line_dedup``, ``near_dedup``, ``curve_shards``,
``packed_ids``, ``quality``, ``sequence_packing``, ``pivot_index`` and ``sentence_pieces``.
``queries`` applies them to the tables of a folder.
"""
