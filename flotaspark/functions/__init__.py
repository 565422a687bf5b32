"""Column expressions shared by the fleet operators (all JVM-side built-ins)."""
