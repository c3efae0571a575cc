"""Column expressions: text normalisation, taxonomies, entity decoders, row rules, months."""
