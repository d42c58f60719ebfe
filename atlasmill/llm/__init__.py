"""Text corpus preprocessing for language-model training. Not used by the rest of the library.

Documents are rows with an integer ``doc_id`` and a ``text``. Token ids are packed into one binary
value per document as little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer``.
"""
