"""Tests for the corpus operators. All texts, chat turns and PII in them are synthetic."""
