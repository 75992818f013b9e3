"""Column-level functions: payload decoding and encoding, cleaning, time helpers."""
