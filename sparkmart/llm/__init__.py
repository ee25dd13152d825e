"""Prepare text for training language models: filter, deduplicate, mix and pack it.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``, or of pages with a
``page_id``, ``url`` and ``html``. Null values, duplicate ids and duplicate rows are allowed. Operators that
return the input columns pass extra columns through, unless an output column of the same name replaces one.
Empty input produces empty output. ``jobs`` applies each operator to the tables in an input directory.
"""
