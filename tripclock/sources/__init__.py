"""Raw input readers and crash-safe table writers."""
