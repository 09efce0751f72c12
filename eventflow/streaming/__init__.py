"""Streaming: arrival-ordered replay, keyed state, micro-batch jobs with versioned state, SQL over streams."""
