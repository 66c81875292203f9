"""Feature extraction and models built on term selection.

The input is a tokenized corpus with ``review_id`` and ``tokens``, plus labels for supervised
training.
"""
