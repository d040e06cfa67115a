"""Tests for the library. All parties, addresses, tax numbers and claims are synthetic."""
