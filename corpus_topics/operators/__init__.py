"""DataFrame-to-DataFrame transformations.

The operators share a few common schemas:

==========  ===================================================================================
texts       ``doc_id``, ``path``, ``text``: raw documents
documents   ``doc_id``, ``document``, ``first_line``, ``content``: cleaned, non-empty documents
tokens      ``doc_id``, ``token_no``, ``token``: tokens from an external segmenter
bags        ``doc_id``, ``terms``, ``term_counts``: each document as a bag of words
counts      ``doc_id``, ``term``, ``tf``: the same term counts in long format
vectors     ``doc_id``, ``term_ids``, ``term_counts``: bags encoded with vocabulary indices
==========  ===================================================================================
"""
