"""Structured Streaming jobs that resume from their checkpoints without duplicating output."""
