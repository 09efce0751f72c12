"""Reusable plan shapes: bucketed ordered prefix aggregates and per-row watermarks."""
