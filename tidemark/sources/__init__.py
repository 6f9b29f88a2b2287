"""Source tables: declared schemas, raw reads, cleaning and quality counts."""
