"""Structured Streaming jobs that incrementally update tables as input arrives.

Every job takes a streaming DataFrame and an output directory, where it also stores checkpoints so
that a restart resumes without losing or duplicating rows. No job uses a watermark: lines can
arrive months late and must still update the totals for their own day or month.
"""
