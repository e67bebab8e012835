"""Streaming jobs that update tables incrementally as files arrive.

Each run processes all new data since the checkpoint in ``output_dir``, stops, and returns the
updated table. Late data is always included, so the jobs use no watermark.
"""
