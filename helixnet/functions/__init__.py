"""Column expressions. Every function here returns a ``Column`` evaluated inside the JVM."""
