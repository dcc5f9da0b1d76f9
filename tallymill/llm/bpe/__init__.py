"""Byte-level BPE encoding and decoding with a published vocabulary."""
