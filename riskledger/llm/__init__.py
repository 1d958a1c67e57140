"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface and the job
that applies it to the stored tables:

* ``language`` - language identification with string kernels.
* ``mixture`` - mixing sources to target weights by weighted fair queueing.
* ``fingerprints`` - bottom-k sketches of shingle hashes.
* ``neighbours`` - approximate nearest neighbours by multiprobe hashing.
* ``quality`` - document quality by attention over passages.
* ``lengths`` - exact histograms of encoded document length.
* ``tokens`` - byte-pair encoding and decoding with a merge automaton.
* ``extraction`` - main text of web pages by a conditional random field.
* ``near_duplicates`` - near-duplicate groups by similarity sketches.
* ``compression_model`` - log-probability by partial matching.
"""
