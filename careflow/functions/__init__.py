"""Column expressions shared by the jobs; all but ``name_key`` stay JVM-side."""
