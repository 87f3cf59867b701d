"""Tests for kithgraph."""
