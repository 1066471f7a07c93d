"""Column-level building blocks: line parsing, id keys and vector distances."""
