"""Analyses built on term selection.

Unless documented otherwise, ``documents`` or ``reviews`` is a tokenized, labelled corpus with
``category`` and ``tokens`` columns, and ``selection`` is a materialized result of
``select_from_counts``.
"""
