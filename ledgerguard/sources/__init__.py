"""Fixed schemas, landed-file readers and sinks."""
