"""Tests for the corpus operators. All texts, pages and addresses built by these tests are synthetic."""
