"""Streaming jobs that update their results incrementally as files arrive and resume after a restart."""
