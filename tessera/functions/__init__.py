"""Column-expression helpers shared by the jobs (all JVM-side built-ins)."""
