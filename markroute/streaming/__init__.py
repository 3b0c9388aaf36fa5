"""Streaming jobs. None uses a watermark, so late messages are never dropped."""
