"""Structured Streaming jobs.

Each job reads a table's files as a stream and stores its checkpoint alongside its output, so rerunning it with the
same ``output_dir`` resumes from that checkpoint. By default a job processes all available files and returns its
output table; with ``trigger_seconds`` it runs until stopped.
"""
