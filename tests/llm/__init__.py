"""Tests for the corpus operators. All texts and chat turns built here are synthetic."""
