"""Tests for the number of rows that jobs process. All test data is synthetic."""
