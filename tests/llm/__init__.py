"""Tests for the corpus operators. All texts, URLs and archives built here are synthetic."""
