"""Column expressions. All run in the JVM except the schemaless JSON traversal in ``json_walk``."""
