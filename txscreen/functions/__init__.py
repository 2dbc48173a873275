"""Column expressions shared by the screening jobs (all JVM-side built-ins)."""
