"""Column expressions: all JVM-side built-ins, usable in select, filter and agg."""
