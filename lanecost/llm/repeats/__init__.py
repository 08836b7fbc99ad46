"""Exact substring deduplication of a corpus using a distributed sparse suffix array.

A *window* is any ``min_bytes`` consecutive bytes of a text. Its *anchor* is the position of its
16-byte substring with the lowest hash (a minimizer; Roberts et al., 2004). Identical windows have the
same anchor, so sorting only the suffixes that start at anchors is enough to find every repeat.
Consecutive windows that share an anchor are shuffled as one *segment*: the suffix and the bytes before it.
"""
