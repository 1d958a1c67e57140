"""Structured Streaming from landed bronze batch files into silver."""
