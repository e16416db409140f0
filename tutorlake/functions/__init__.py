"""Column builders shared by every layer (all JVM-side built-ins)."""
