"""Tests for the corpus operators. All texts, names, numbers and credentials are synthetic."""
