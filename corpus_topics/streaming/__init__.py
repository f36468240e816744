"""Structured Streaming jobs. Each can be stopped at any time and resumed from its output folder.

No job sets a watermark, so late-arriving changes are never dropped.
"""
