"""Structured Streaming jobs that incrementally update tables as match files and scorer messages arrive.

Corrections can arrive days late and must not be dropped, so no job sets a watermark. Each job persists its state in
its own tables rather than in executor memory, and a micro-batch rewrites only the affected matches.
"""
