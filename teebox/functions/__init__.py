"""Column expressions shared by the jobs; all run inside the JVM except the
name normaliser, which is an Arrow-batched pandas UDF."""
