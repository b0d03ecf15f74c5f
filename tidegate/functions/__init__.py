"""Column expressions: strict parsers, cleansing, record keys, decoding and format syntax."""
