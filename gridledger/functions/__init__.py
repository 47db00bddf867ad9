"""Column expressions for text, dates, file names, URLs and HTML. All of them run in the JVM."""
