"""Tests for termselect. All inline reviews and other test inputs are synthetic."""
