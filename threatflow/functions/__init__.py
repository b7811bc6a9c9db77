"""Column expressions: decoding, parsing and encoding events, labels and address forms."""
