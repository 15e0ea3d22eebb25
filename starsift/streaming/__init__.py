"""Structured Streaming jobs that incrementally update stored results as files arrive.

Each job has a `start_...` function to run it and a `read_...` function to read its output. A job
stores its checkpoint and tables under one output path; when restarted with the same path, it
resumes with exactly-once semantics. The jobs never drop late data, so none of them sets a
watermark.
"""
