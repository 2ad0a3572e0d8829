"""Column expressions (JVM-side) and the few per-row Python helpers."""
