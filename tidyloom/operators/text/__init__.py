"""Operators on corpora of mixed Han and Latin text, given as ``doc_id`` and ``body`` columns."""
