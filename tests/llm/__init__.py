"""Tests for the corpus operators. All texts, chat turns and URLs in these tests are synthetic."""
