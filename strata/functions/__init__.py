"""Column expressions used by the operators: time parsing and formatting,
strict number parsing, payload JSON handling.  All run inside the JVM."""
