"""Structured Streaming versions of the jobs.

None of them uses a watermark, because watermarks drop late records. Each job resumes from its
checkpoint directory, and all writes are idempotent, so reprocessing a micro-batch after a crash
does not change the result.
"""
