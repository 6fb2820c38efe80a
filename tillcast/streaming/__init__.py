"""Continuous and incremental jobs: streams of exports merged into current-state tables."""
