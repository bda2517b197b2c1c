"""Column expressions. YAML, XML and JSON are parsed in Arrow UDFs; everything else runs in the JVM."""
