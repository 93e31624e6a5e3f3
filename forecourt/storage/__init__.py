"""Output storage: data lake layers, atomically replaced tables, scratch space and a database."""
