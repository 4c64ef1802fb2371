"""Byte-pair encoding (BPE), token counting and training sequence packing."""
