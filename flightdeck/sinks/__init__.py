"""Writers: keyed serving tables, write-once batch outputs, topics, text results."""
