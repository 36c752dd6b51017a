"""Structured Streaming versions of the jobs.

No query uses a watermark, because documents can arrive weeks late and must still be processed. State
is therefore kept in the store's tables rather than in Spark's state store. Each query resumes from its
checkpoint after a restart, and replaying a micro-batch is idempotent.
"""
