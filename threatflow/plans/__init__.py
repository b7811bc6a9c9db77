"""Named jobs over a folder of tables (batch) and their streaming forms."""
