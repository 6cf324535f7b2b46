"""Native column expressions. Each accepts columns or column names and runs in the JVM, without Python UDFs."""
