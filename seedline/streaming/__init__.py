"""Structured Streaming jobs that incrementally update a stored result as input files arrive.

Each job takes a session, the input table directory, an ``output_dir`` and a ``MicroBatchConfig``. By default
it processes all available data, stops and returns its result. Rerunning with the same ``output_dir`` resumes
from the checkpoint. Late data must always be included, so no job sets a watermark.
"""
