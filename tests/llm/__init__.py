"""Tests for the corpus operators. All texts, pages and addresses in these tests are synthetic."""
