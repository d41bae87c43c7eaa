"""Test helpers: input data builders and simple, unoptimized reference implementations of the jobs."""
