"""Tests for the LLM text preprocessing jobs."""
