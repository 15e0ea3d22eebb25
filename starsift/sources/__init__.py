"""Readers and writers for dumps, exports, stored tables and scratch storage."""
