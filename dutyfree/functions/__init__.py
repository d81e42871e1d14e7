"""Row-level expressions and parsers. All use only built-in Spark functions and support streaming."""
