"""Preparing text corpora for language-model training.

Each module holds one operator on a documents table (``doc_id``, ``text``,
``source`` and whatever else the caller carries) and the job that applies it to
the stored table. Words are runs of characters other than the six ASCII white
space characters, unless a module says otherwise.
"""
