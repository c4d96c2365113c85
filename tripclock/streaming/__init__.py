"""Structured Streaming jobs that read from Parquet file sources.

Every ``start_*`` job returns its running query. By default it processes the available files and
stops; if ``every`` is set, it keeps running at that trigger interval. A job restarted with the
same checkpoint resumes where it stopped.
"""
