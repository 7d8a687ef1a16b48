"""Tests for shelfspark."""
