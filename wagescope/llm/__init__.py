"""Operators that prepare text for training language models.

Each module holds one operator and the job that applies it to a folder of
tables. Nothing else in the library imports this package.

- ``url_filter``       allow / block lists of hosts and paths behind a blocked Bloom filter
- ``secrets``          credential findings with a forest that removes false positives
- ``near_duplicates``  groups of near-identical documents (MinHash, odd sketches, exact check)
- ``quotations``       conversations rebuilt from messages that quote each other
- ``line_dedup``       removal of lines repeated over many documents
- ``byte_pairs``       byte-level BPE encoding and decoding
- ``toxicity``         calibrated toxicity scores from dense text features
- ``importance``       selection of documents that resemble good text
- ``decontamination``  passages of test items found in documents, edited copies included
- ``vector_search``    exact top-k inner-product search
- ``curve_search``     approximate nearest neighbours along space-filling curves
- ``phrases``          frequent phrases and how firmly their words belong together
- ``prefix_tree``      the tree of conversation beginnings
"""
