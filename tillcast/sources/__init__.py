"""Readers and writers at the edge of the jobs: raw exports, JSON payloads, output tables."""
