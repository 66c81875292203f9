"""The array code that the operators run on one bounded batch of rows inside a task."""
