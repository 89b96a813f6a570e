"""Test suite for shoptrail."""
