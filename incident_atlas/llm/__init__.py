"""Prepare text corpora for training language models: filter, deduplicate, mix, shard, archive and encode.

Operators read the columns ``doc_id`` and ``text`` and, where documented, ``lang`` and ``source``. Ids may be duplicated
or null: a report has one row per input row. Additional columns may have any name. Reports omit them,
and functions that return documents pass them through unchanged.
"""
