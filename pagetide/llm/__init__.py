"""Operators that turn a web crawl into training data for language models.

``site_templates``   main text extraction with site-level boilerplate removal
``url_filter``       allowlist and blocklist rules for hosts and paths
``quality``          heuristic quality metrics, scored with an isolation forest
``jaccard``          exact near-duplicate join on word shingles
``decontamination``  benchmark overlap detection that tolerates word substitutions
``licenses``         licence notice detection
``sanitisation``     detection of personal data (PII) and the terms that reveal it
``secret_scan``      credential detection
``packing``          token sequence packing with a controlled source mixture
``sharding``         file layout that supports pruning on multiple columns
``queries``          entry points that run each operator on a directory of standard tables

Documents are rows with an integer `doc_id` and a `text` column. Every operator processes texts
without truncation and documents how it handles nulls, duplicate rows and empty tables.

Nothing else in the library imports this package, so its dependencies are optional.
"""
