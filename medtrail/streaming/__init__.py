"""Jobs that run on streams of new rows."""
