"""Text corpus preparation for language model training: extraction, scanning, filtering, deduplication and packing.

All operators follow the same conventions. Null text is treated as an empty string, and texts are always processed
in full. Only the columns specified in a call are read, so other columns may have any name. Unless documented
otherwise, each input row produces one output row, including duplicate rows and rows with null ids, and an empty
input produces an empty result.
"""
