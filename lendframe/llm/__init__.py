"""Text corpus preprocessing for language model training.

``language``         language identification using unigram models marginalized over all segmentations
``simhash``          near-duplicate clustering using bit-sliced fingerprint comparison
``decontamination``  benchmark contamination detection using a prefix-filtered set join
``word_repeats``     word span deduplication using De Bruijn graph compaction
``byte_repeats``     byte substring deduplication using a depth-limited suffix radix sort
``mixing``           curriculum-based source mixing with target weights
``token_counts``     BPE token counting using rank-synchronous merging
``token_store``      on-disk token id storage, compressed per document with a shared dictionary
``web_archives``     byte-range reads of WARC records in ZIP archives
``neighbours``       nearest neighbour search using a random projection forest
``jobs``             jobs that run these steps on the tables in a data directory

A documents table has an integer ``doc_id`` and a string ``text`` column. All other columns are passed through, except
that an output column overwrites any input column with the same name.
"""
