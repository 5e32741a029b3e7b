"""Preparing text corpora for language-model training.

Quality scoring and filtering, near-duplicate and repeated-passage removal,
benchmark decontamination, licence scans, web archives, token packing and
sharding.  Each module holds one operator as ``DataFrame -> DataFrame``
functions; :mod:`panelstat.llm.queries` applies them to a folder of tables.
"""
