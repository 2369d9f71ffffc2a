"""Structured Streaming versions of the jobs, reading from a landing directory.

Each job takes a feed and a lake and returns its running query. Checkpoints are stored in the
lake, so a job restarted on the same lake resumes where it stopped.
"""
