"""Tests for the holdfast library."""
