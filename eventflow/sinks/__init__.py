"""Sinks: text, tab-separated, labelled and key-value outputs."""
