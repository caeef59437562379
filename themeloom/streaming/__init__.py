"""Structured Streaming jobs.

Each call processes the files that have arrived since the previous run and returns the stored result. Calls with
the same `output` resume from its checkpoint, so jobs can be scheduled as often as needed. No job uses a
watermark: backdated and duplicate records can arrive arbitrarily late, and late data must not be dropped.
"""
