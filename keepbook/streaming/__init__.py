"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job processes all available input, then returns its output table. Rerunning it with the
same ``output_dir`` resumes from its checkpoint.
"""
